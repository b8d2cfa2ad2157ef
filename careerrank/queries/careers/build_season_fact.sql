SELECT player_id, s.player_name, season, canonical_player_id, peak_z, winning_z, era_score, longevity_z
FROM season_scores AS s
JOIN identity_map USING (player_id)
LEFT JOIN longevity_scores USING (canonical_player_id)
