WITH scored AS (
    SELECT
        minutes_floor, season, ws_per_48,
        CASE WHEN min(ws_per_48) OVER peers < max(ws_per_48) OVER peers
            THEN (ws_per_48 - avg(ws_per_48) OVER peers) / stddev_samp(ws_per_48) OVER peers
        END AS peak_z
    FROM enrich_seasons
    JOIN unnest([0, 250, 500, 1000, 1500]) AS floors (minutes_floor)
        ON games_played::BIGINT * min_per_game >= minutes_floor
    WHERE ws_per_48 IS NOT NULL
    WINDOW peers AS (PARTITION BY minutes_floor, season)
)
SELECT
    minutes_floor, season, count(*) AS qualified,
    avg(ws_per_48) AS mean_ws_per_48, stddev_samp(ws_per_48) AS sd_ws_per_48,
    count(*) FILTER (peak_z >= 1) AS primes, max(peak_z) AS top_peak_z
FROM scored
GROUP BY minutes_floor, season
