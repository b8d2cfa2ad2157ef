SELECT player_id, player_name, composite, rank, coalesce(saved.description, drafted.description) AS description
FROM rank_all_careers
JOIN template_descriptions AS drafted USING (player_id)
LEFT JOIN saved_descriptions AS saved USING (player_id)
