SELECT
    season, count(*) AS total, count(per) AS matched, count(*) - count(per) AS unmatched,
    coalesce(
        list(player_name ORDER BY player_name) FILTER (per IS NULL AND player_name IS NOT NULL), []
    ) AS unmatched_names
FROM enrich_seasons
GROUP BY season
