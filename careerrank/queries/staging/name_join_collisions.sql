SELECT
    season, player_name_key, m.player_id, m.player_name, a.slug, a.player_name AS advanced_name,
    count(*) OVER (PARTITION BY season, a.player_name) AS modern_rows,
    count(*) OVER (PARTITION BY season, m.player_id) AS advanced_rows,
    row_number() OVER (
        PARTITION BY season, m.player_id ORDER BY a.player_name = m.player_name DESC, a.player_name
    ) = 1 AS chosen
FROM stage_modern_totals AS m
JOIN stage_advanced_stats AS a USING (season, player_name_key)
QUALIFY modern_rows > 1 OR advanced_rows > 1
