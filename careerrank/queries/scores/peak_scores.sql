SELECT
    player_id, player_name, season, ws_per_48,
    CASE WHEN min(ws_per_48) OVER peers < max(ws_per_48) OVER peers
        THEN (ws_per_48 - avg(ws_per_48) OVER peers) / stddev_samp(ws_per_48) OVER peers
    END AS peak_z
FROM enrich_seasons
WHERE ws_per_48 IS NOT NULL AND games_played::BIGINT * min_per_game >= 500
WINDOW peers AS (PARTITION BY season)
