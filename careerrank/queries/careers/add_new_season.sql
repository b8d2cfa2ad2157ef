-- Primes are decided within a season and links long before the last one, so last year's are today's earlier ones.
WITH previous AS (
    SELECT
        canonical_player_id AS player_id,
        count(*) AS primes,
        (count(*) - avg(count(*)) OVER ()) / nullif(stddev_samp(count(*)) OVER (), 0) AS previous_longevity_z
    FROM prime_seasons
    WHERE season <> '2025-26'
    GROUP BY canonical_player_id
)
SELECT
    * EXCLUDE (primes),
    CASE WHEN primes IS NULL THEN 'new' WHEN prime_season_count > primes THEN 'extended' ELSE 'carried' END AS status
FROM export_career_scores
LEFT JOIN previous USING (player_id)
