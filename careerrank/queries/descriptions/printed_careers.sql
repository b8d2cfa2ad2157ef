SELECT
    player_id, coalesce(player_name, player_id) AS name, prime_span_start, prime_span_end, prime_season_count,
    coalesce(format('{:.2f}', COLUMNS('(.*)_(z|score)$')), 'not enough data') AS "\1"
FROM export_career_scores
