SELECT
    request_id, row_number() OVER by_rank::INTEGER AS rank, c.player_id, player_name, composite
FROM name_matches AS m
JOIN mix_composites AS c ON c.player_id = m.player_id AND c.mix_id IS NOT DISTINCT FROM m.mix_id
WHERE kind = 'search' AND composite IS NOT NULL
WINDOW by_rank AS (PARTITION BY request_id ORDER BY c.rank)
QUALIFY row_number() OVER by_rank <= 100
