SELECT 'old' AS side, player_id, player_name, player_name_key AS name_key, max(season)[:4]::INTEGER + 1 AS end_year
FROM stage_legacy_totals
WHERE player_name IS NOT NULL
GROUP BY ALL
HAVING end_year >= 1993
UNION ALL
SELECT 'modern', player_id::VARCHAR, player_name, player_name_key, min(season)[:4]::INTEGER + 1 AS end_year
FROM stage_modern_totals
WHERE player_name IS NOT NULL
GROUP BY ALL
HAVING end_year <= 2001
