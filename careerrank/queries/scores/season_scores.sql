SELECT player_id, t.player_name, season, peak_z, winning_z, era_score
FROM unify_totals AS t
LEFT JOIN peak_scores USING (player_id, season)
LEFT JOIN winning_scores USING (player_id, season)
LEFT JOIN era_scores USING (player_id, season)
