SELECT 'old' AS side, old_player_id AS player_id, count(DISTINCT modern_player_id) AS partners
FROM link_careers GROUP BY ALL
UNION ALL
SELECT 'modern', modern_player_id::VARCHAR, count(DISTINCT old_player_id) FROM link_careers GROUP BY ALL
