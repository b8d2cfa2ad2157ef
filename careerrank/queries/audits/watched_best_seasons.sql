SELECT
    player_name,
    row_number() OVER (
        PARTITION BY player_name ORDER BY round(peak_z, 9) DESC, season, player_id, canonical_player_id
    )::INTEGER AS rank,
    season, player_id, canonical_player_id, peak_z
FROM watched_season_history
WHERE peak_z IS NOT NULL
