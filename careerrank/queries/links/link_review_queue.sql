SELECT
    row_number() OVER (
        ORDER BY round(match_probability, 12), old_player_id, modern_player_id, name_old, name_modern
    ) AS queue_position,
    *
FROM link_careers
WHERE match_probability < 0.8
