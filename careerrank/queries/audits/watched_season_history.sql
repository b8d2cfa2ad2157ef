SELECT
    player_name,
    row_number() OVER (PARTITION BY player_name ORDER BY season, player_id, canonical_player_id) AS list_position,
    season, player_id, canonical_player_id, peak_z, winning_z, era_score, longevity_z
FROM build_season_fact
SEMI JOIN watch_names USING (player_name)
