WITH blended AS (
    SELECT
        *,
        list_sum([35 * peak_z, 30 * winning_z, 20 * era_score])
            / (35 + if(winning_z IS NULL, 0, 30) + if(era_score IS NULL, 0, 20)) AS composite
    FROM season_scores
    WHERE peak_z IS NOT NULL
)
SELECT
    season,
    row_number() OVER (
        PARTITION BY season ORDER BY round(composite, 9) DESC, round(peak_z, 9) DESC, player_id
    )::INTEGER AS rank,
    * EXCLUDE (season)
FROM blended
QUALIFY rank <= 10
