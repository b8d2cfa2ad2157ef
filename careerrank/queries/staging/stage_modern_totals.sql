SELECT
    player_id,
    coalesce(corrected_name, player_name) AS player_name,
    name_key AS player_name_key,
    season, team_id, gp AS games_played,
    TRY_CAST(mp_pg::VARCHAR AS DECIMAL(5, 1)) AS min_per_game,
    TRY_CAST(pts_pg::VARCHAR AS DECIMAL(5, 1)) AS pts_per_game,
    TRY_CAST(reb_pg::VARCHAR AS DECIMAL(5, 1)) AS reb_per_game,
    TRY_CAST(ast_pg::VARCHAR AS DECIMAL(5, 1)) AS ast_per_game,
    TRY_CAST(stl_pg::VARCHAR AS DECIMAL(5, 1)) AS stl_per_game,
    TRY_CAST(blk_pg::VARCHAR AS DECIMAL(5, 1)) AS blk_per_game,
    TRY_CAST(tov_pg::VARCHAR AS DECIMAL(5, 1)) AS tov_per_game
FROM ingest_modern_totals
LEFT JOIN name_fixes USING (player_id)
LEFT JOIN spelling_keys ON name = coalesce(corrected_name, player_name)
