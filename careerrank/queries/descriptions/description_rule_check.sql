WITH texts AS (
    SELECT player_id, [lower(w) FOR w IN regexp_extract_all(description, '[A-Za-z0-9]+')] AS words
    FROM saved_descriptions
), teams AS (
    SELECT team, lower(array_to_string(regexp_extract_all(team, '[A-Za-z0-9]+'), ' ')) AS phrase
    FROM (SELECT DISTINCT team FROM advanced_feed)
), mentions AS (
    SELECT player_id, list(team ORDER BY team) AS named
    FROM (SELECT player_id, ' ' || array_to_string(words, ' ') || ' ' AS spaced FROM texts)
    JOIN teams ON phrase <> '' AND contains(spaced, ' ' || phrase || ' ')
    GROUP BY player_id
)
SELECT
    player_id,
    len(words)::INTEGER AS word_count,
    [w FOR w IN ['award', 'awards', 'draft', 'drafted'] IF list_contains(words, w)] AS banned_words,
    coalesce(named, []) AS teams_named,
    len(words) > 0 AND named IS NULL AND NOT list_has_any(words, ['award', 'awards', 'draft', 'drafted']) AS passes
FROM texts
LEFT JOIN mentions USING (player_id)
