SELECT
    coalesce(season, 'all') AS season, count(*) AS total, count(bpm) AS matched,
    count(bpm) / nullif(count(*), 0) AS match_rate
FROM enrich_seasons AS e
WHERE e.season < '1996-97'
GROUP BY ROLLUP (e.season)
