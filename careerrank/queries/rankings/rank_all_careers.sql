SELECT
    player_id, player_name, composite,
    list_count([peak_z, winning_z, era_score, longevity_z])::INTEGER AS scores_used, rank
FROM mix_composites
WHERE mix_id IS NULL
