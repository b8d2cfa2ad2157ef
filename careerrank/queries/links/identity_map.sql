SELECT DISTINCT player_id, coalesce(modern_player_id::VARCHAR, player_id) AS canonical_player_id
FROM unify_totals
LEFT JOIN link_careers ON old_player_id = player_id
