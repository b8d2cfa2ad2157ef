-- levenshtein counts bytes here, so each pair's non-ASCII letters first become capitals, which no key has.
WITH lonely_modern AS (
    SELECT * FROM stage_modern_totals ANTI JOIN stage_advanced_stats USING (season, player_name_key)
), lonely_advanced AS (
    SELECT * FROM stage_advanced_stats ANTI JOIN stage_modern_totals USING (season, player_name_key)
), pairs AS (
    SELECT
        season, m.player_id, m.player_name, a.slug, a.player_name AS advanced_name,
        m.player_name_key AS one, a.player_name_key AS other,
        coalesce(array_to_string(list_distinct(regexp_extract_all(one || other, '[^\x00-\x7f]')), ''), '') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM lonely_modern AS m
    JOIN lonely_advanced AS a USING (season)
    WHERE abs(length(m.player_name_key) - length(a.player_name_key)) <= 2
)
SELECT
    season, player_id, player_name, slug, advanced_name,
    levenshtein(translate(one, wide, narrow), translate(other, wide, narrow))::INTEGER AS distance
FROM pairs
WHERE distance <= 2
