SELECT player_id AS canonical_player_id, first(player_name ORDER BY season DESC) AS player_name
FROM unify_totals
WHERE player_name IS NOT NULL
GROUP BY player_id
