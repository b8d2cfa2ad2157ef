SELECT
    canonical_player_id, player_name, primes AS prime_season_count,
    (primes - avg(primes) OVER ()) / nullif(stddev_samp(primes) OVER (), 0) AS longevity_z
FROM (SELECT canonical_player_id, player_name, prime_season_count AS primes FROM career_scores)
