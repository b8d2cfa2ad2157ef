SELECT
    player_id,
    format(
        'Describe this career in 2-3 sentences, from these numbers only. Player: {}; prime: {} to {}; '
            || 'elite seasons: {}; peak: {}; winning: {}; era: {}; longevity: {}',
        name, prime_span_start, prime_span_end, prime_season_count, peak, winning, era, longevity
    ) AS prompt
FROM printed_careers
ANTI JOIN saved_descriptions USING (player_id)
