SELECT
    season,
    row_number() OVER (PARTITION BY season ORDER BY player_name NULLS LAST, player_id) AS list_position,
    player_id, player_name
FROM enrich_seasons
WHERE season < '1996-97' AND bpm IS NULL
