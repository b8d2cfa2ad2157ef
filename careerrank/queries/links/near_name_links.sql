-- levenshtein counts bytes here, so each pair's non-ASCII letters first become capitals, which no key has.
WITH lonely AS (
    SELECT * FROM boundary_records ANTI JOIN score_candidate_pairs USING (name_key)
), pairs AS (
    SELECT
        o.player_id AS old_player_id, TRY_CAST(m.player_id AS BIGINT) AS modern_player_id,
        o.player_name AS name_old, m.player_name AS name_modern, m.end_year - o.end_year AS year_gap,
        o.name_key AS one, m.name_key AS other,
        coalesce(array_to_string(list_distinct(regexp_extract_all(one || other, '[^\x00-\x7f]')), ''), '') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM lonely AS o
    JOIN lonely AS m ON abs(length(o.name_key) - length(m.name_key)) <= 2
    WHERE o.side = 'old' AND m.side = 'modern'
)
SELECT
    * EXCLUDE (one, other, wide, narrow),
    levenshtein(translate(one, wide, narrow), translate(other, wide, narrow))::INTEGER AS distance
FROM pairs
WHERE distance <= 2
