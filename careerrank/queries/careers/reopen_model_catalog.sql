SELECT
    player_id, season, canonical_player_id,
    earlier.season IS NOT NULL AS in_table, later.season IS NOT NULL AS in_views,
    earlier.peak_z AS table_peak_z, later.peak_z AS view_peak_z,
    earlier.longevity_z AS table_longevity_z, later.longevity_z AS view_longevity_z
FROM first_load_build_season_fact AS earlier
FULL JOIN build_season_fact AS later USING (player_id, season, canonical_player_id)
