SELECT
    canonical_player_id AS player_id, player_name, prime_span_start, prime_span_end, prime_season_count,
    COLUMNS('^career_(.*)') AS "\1", longevity_z
FROM career_scores
JOIN (SELECT canonical_player_id, longevity_z FROM longevity_scores) USING (canonical_player_id)
