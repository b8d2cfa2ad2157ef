SELECT
    request_id, c.player_id, player_name,
    format(
        'Prime: {} – {} ({} season{})',
        prime_span_start, prime_span_end, prime_season_count, if(prime_season_count = 1, '', 's')
    ) AS span_label,
    composite, peak_z, winning_z, era_score, longevity_z, nullif(description, '') AS description
FROM distinct_requests AS r
JOIN mix_composites AS c ON c.player_id = r.player_id AND c.mix_id IS NOT DISTINCT FROM r.mix_id
LEFT JOIN saved_descriptions AS d ON d.player_id = c.player_id
WHERE kind = 'detail'
