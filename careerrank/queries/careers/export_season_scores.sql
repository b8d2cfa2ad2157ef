SELECT * EXCLUDE (canonical_player_id) FROM build_season_fact WHERE peak_z IS NOT NULL
