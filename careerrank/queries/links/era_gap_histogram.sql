WITH leaving AS (
    SELECT player_name, max(season)[:4]::INTEGER AS year FROM stage_legacy_totals GROUP BY player_name
), arriving AS (
    SELECT player_name, min(season)[:4]::INTEGER AS year FROM stage_modern_totals GROUP BY player_name
)
SELECT arriving.year - leaving.year AS gap, count(*) AS name_count
FROM leaving
JOIN arriving USING (player_name)
WHERE leaving.year >= 1992 AND arriving.year <= 2000
GROUP BY gap
