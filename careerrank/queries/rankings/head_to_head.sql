SELECT
    request_id,
    unnest(['composite', 'peak_z', 'winning_z', 'era_score', 'longevity_z']) AS dimension,
    a.player_id, a.player_name, a.prime_span_start || ' to ' || a.prime_span_end AS player_span,
    unnest([a.composite, a.peak_z, a.winning_z, a.era_score, a.longevity_z]) AS player_value,
    opponent_id, b.player_name AS opponent_name, b.prime_span_start || ' to ' || b.prime_span_end AS opponent_span,
    unnest([b.composite, b.peak_z, b.winning_z, b.era_score, b.longevity_z]) AS opponent_value
FROM distinct_requests AS r
JOIN mix_composites AS a ON a.player_id = r.player_id AND a.mix_id IS NOT DISTINCT FROM r.mix_id
JOIN mix_composites AS b ON b.player_id = r.opponent_id AND b.mix_id IS NOT DISTINCT FROM r.mix_id
WHERE kind = 'compare' AND r.player_id <> r.opponent_id
