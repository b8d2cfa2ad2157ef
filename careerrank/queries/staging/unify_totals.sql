SELECT
    player_id::VARCHAR AS player_id, player_name, player_name_key, season, team_id::VARCHAR AS team_key,
    games_played, COLUMNS('_per_game$')
FROM stage_modern_totals
UNION ALL
SELECT * FROM stage_legacy_totals
