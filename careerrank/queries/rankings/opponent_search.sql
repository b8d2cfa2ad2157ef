SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(peak_z, 9) DESC, player_id)::INTEGER AS rank,
    player_id AS opponent_id, player_name AS opponent_name, peak_z
FROM name_matches
JOIN export_career_scores USING (player_id)
WHERE kind = 'opponent' AND player_id IS DISTINCT FROM picked_id
QUALIFY rank <= 8
