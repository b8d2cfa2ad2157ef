SELECT
    count(*) AS population,
    avg(bpm) AS bpm_mean, stddev_samp(bpm) AS bpm_sd,
    avg(ts_pct) AS ts_pct_mean, stddev_samp(ts_pct) AS ts_pct_sd
FROM enrich_seasons
WHERE bpm + ts_pct IS NOT NULL AND games_played >= 20
