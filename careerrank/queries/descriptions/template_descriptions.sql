SELECT
    player_id,
    format(
        'During a {}-season prime ({} to {}), {} had {} peak dominance (z={}) and {} winning impact (z={}). '
            || 'Against all of history their efficiency was {} (z={}), over a {} run.',
        prime_season_count, prime_span_start, prime_span_end, name, peak_tier, peak, winning_tier, winning,
        era_tier, era, longevity_tier
    ) AS description
FROM printed_careers
JOIN career_tiers USING (player_id)
