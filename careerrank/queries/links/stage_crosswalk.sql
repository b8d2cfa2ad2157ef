SELECT
    old_player_id,
    modern_player_id::VARCHAR AS modern_player_id,
    match_probability::VARCHAR::DECIMAL(6, 5) AS match_probability,
    manually_reviewed
FROM link_careers
