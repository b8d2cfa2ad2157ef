SELECT
    player_id, player_name, season,
    CASE WHEN count(DISTINCT bpm) OVER () > 1 THEN (bpm - avg(bpm) OVER ()) / stddev_samp(bpm) OVER () END AS bpm_z,
    CASE WHEN count(DISTINCT ts_pct) OVER () > 1
        THEN (ts_pct - avg(ts_pct) OVER ()) / stddev_samp(ts_pct) OVER ()
    END AS ts_pct_z,
    (bpm_z + ts_pct_z) / 2 AS era_score
FROM enrich_seasons
WHERE bpm + ts_pct IS NOT NULL AND games_played::BIGINT * min_per_game >= 500
