WITH matched AS (
    SELECT a.slug AS old_player_id, m.player_id AS modern_player_id
    FROM stage_modern_totals AS m
    JOIN stage_advanced_stats AS a USING (season, player_name_key)
    QUALIFY count(*) OVER (PARTITION BY season, player_name_key) = 1
), candidates AS (
    SELECT old_player_id, modern_player_id, true AS linked FROM link_careers
    UNION ALL
    SELECT *, false FROM matched WHERE old_player_id IN (SELECT player_id FROM stage_legacy_totals)
), counted AS (
    SELECT
        old_player_id, modern_player_id, bool_or(linked) AS is_linked,
        count(*) FILTER (NOT linked) AS seasons_under_slug,
        (SELECT count(*) FROM matched WHERE modern_player_id = candidates.modern_player_id) AS matched_seasons
    FROM candidates
    GROUP BY old_player_id, modern_player_id
)
SELECT
    * EXCLUDE (is_linked),
    CASE
        WHEN seasons_under_slug > matched_seasons / 2 THEN if(is_linked, 'confirmed', 'missed')
        WHEN is_linked THEN if(seasons_under_slug = 0 AND matched_seasons > 0, 'contradicted', 'unclear')
    END AS verdict
FROM counted
WHERE verdict IS NOT NULL
