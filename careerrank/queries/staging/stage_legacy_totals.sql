SELECT
    slug AS player_id, name AS player_name, name_key AS player_name_key, season, team AS team_name,
    TRY_CAST(games_played AS INTEGER) AS games_played,
    TRY_CAST(COLUMNS('_per_game$')::VARCHAR AS DECIMAL(5, 1))
FROM ingest_legacy_totals
LEFT JOIN spelling_keys USING (name)
