SELECT
    player_id,
    if(careers.player_id IS NULL, '(unknown id: ' || player_id || ')', player_name) AS label,
    careers.player_id IS NOT NULL AS known,
    description
FROM saved_descriptions
LEFT JOIN export_career_scores AS careers USING (player_id)
