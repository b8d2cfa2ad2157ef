SELECT row_number() OVER (ORDER BY round(peak_z, 9) DESC NULLS LAST, player_id) AS list_position, *
FROM export_career_scores
LEFT JOIN saved_descriptions USING (player_id)
