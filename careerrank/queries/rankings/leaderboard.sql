SELECT rank::INTEGER AS rank, * EXCLUDE (mix_id, rank) FROM mix_composites WHERE mix_id IS NULL AND rank <= 100
