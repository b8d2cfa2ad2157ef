WITH lines AS (
    SELECT *
    FROM advanced_feed
    WHERE season < '1973-74'
    QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY slug, season, team, is_combined_totals)
)
SELECT
    slug, name, season,
    CASE WHEN isfinite(box_plus_minus) THEN (box_plus_minus - bpm_mean) / nullif(bpm_sd, 0) END AS bpm_z,
    CASE WHEN isfinite(true_shooting_percentage)
        THEN (true_shooting_percentage - ts_pct_mean) / nullif(ts_pct_sd, 0)
    END AS ts_pct_z,
    (bpm_z + ts_pct_z) / 2 AS era_score
FROM lines
JOIN era_baseline_moments ON true
QUALIFY row_number() OVER (
    PARTITION BY slug, season ORDER BY is_combined_totals DESC, games_played DESC NULLS LAST, team NULLS LAST
) = 1
