WITH spellings AS (
    SELECT player_name AS name, true AS delivered FROM modern_player_feed
    UNION ALL SELECT name, true FROM legacy_stint_feed
    UNION ALL SELECT name, true FROM advanced_feed
    UNION ALL SELECT corrected_name, false FROM name_fixes
), plain AS (
    SELECT name, bool_or(delivered) AS delivered, lower(translate(strip_accents(name), '.''-', '')) AS letters
    FROM spellings
    WHERE name IS NOT NULL
    GROUP BY name
)
SELECT
    name,
    delivered,
    letters.regexp_replace('\s+(jr|sr|ii|iii|iv|v)$', '').regexp_replace('\s[a-z]\s', ' ', 'g') AS name_key
FROM plain
