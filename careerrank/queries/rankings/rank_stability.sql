SELECT
    player_id, player_name, count(*) AS mixes_ranked, min(rank) AS best_rank, max(rank) AS worst_rank,
    avg(rank) AS mean_rank, count(*) FILTER (rank <= 100) AS top_100_count
FROM mix_composites
WHERE mix_id IS NOT NULL AND composite IS NOT NULL
GROUP BY player_id, player_name
