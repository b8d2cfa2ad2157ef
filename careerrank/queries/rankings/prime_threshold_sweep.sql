WITH rolled_up AS (
    SELECT
        threshold, canonical_player_id, count(*) AS primes,
        avg(peak_z) AS peak, avg(winning_z) AS winning, avg(era_score) AS era
    FROM season_scores
    JOIN identity_map USING (player_id)
    JOIN unnest([0.50, 0.75, 1.00, 1.25, 1.50, 2.00]) AS thresholds (threshold) ON peak_z >= threshold
    GROUP BY threshold, canonical_player_id
), blended AS (
    SELECT
        *,
        count(*) OVER peers AS careers,
        (primes - avg(primes) OVER peers) / nullif(stddev_samp(primes) OVER peers, 0) AS longevity,
        list_sum([35 * peak, 30 * winning, 20 * era, 15 * longevity])
            / (35 + if(winning IS NULL, 0, 30) + if(era IS NULL, 0, 20) + if(longevity IS NULL, 0, 15)) AS composite
    FROM rolled_up
    WINDOW peers AS (PARTITION BY threshold)
)
SELECT
    threshold,
    row_number() OVER (
        PARTITION BY threshold ORDER BY round(composite, 9) DESC, round(peak, 9) DESC, canonical_player_id
    )::INTEGER AS rank,
    canonical_player_id AS player_id, player_name, primes AS prime_season_count, composite, careers
FROM blended
LEFT JOIN latest_names USING (canonical_player_id)
QUALIFY rank <= 100
