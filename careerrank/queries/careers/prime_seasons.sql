SELECT canonical_player_id, s.* FROM season_scores AS s JOIN identity_map USING (player_id) WHERE peak_z >= 1
