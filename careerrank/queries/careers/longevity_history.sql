WITH standing AS (
    SELECT canonical_player_id, now.season, count(*) AS primes_so_far, bool_or(p.season = now.season) AS is_prime
    FROM prime_seasons AS p
    JOIN covered_seasons AS now ON p.season <= now.season
    GROUP BY canonical_player_id, now.season
)
SELECT
    canonical_player_id, season, primes_so_far,
    count(*) OVER peers AS careers_so_far,
    (primes_so_far - avg(primes_so_far) OVER peers) / nullif(stddev_samp(primes_so_far) OVER peers, 0) AS longevity_z
FROM standing
WINDOW peers AS (PARTITION BY season)
QUALIFY is_prime
