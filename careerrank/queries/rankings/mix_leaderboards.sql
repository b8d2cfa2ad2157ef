SELECT mix_id, rank::INTEGER AS rank, player_id, player_name, composite
FROM mix_composites
WHERE mix_id IS NOT NULL AND composite IS NOT NULL AND rank <= 100
