SELECT team_key, season, wins, losses, TRY_CAST(win_pct::VARCHAR AS DECIMAL(5, 3)) AS win_pct
FROM (
    SELECT team_id::VARCHAR AS team_key, * EXCLUDE (team_id) FROM ingest_modern_standings
    UNION ALL
    SELECT * FROM ingest_legacy_standings
)
