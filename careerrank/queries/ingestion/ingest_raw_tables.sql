WITH expected AS (
    SELECT
        season,
        unnest(CASE
            WHEN modern THEN ['raw_player_season_totals', 'raw_team_season_records', 'raw_player_advanced_stats']
            ELSE ['raw_player_basic_totals_old', 'raw_team_standings_old', 'raw_player_advanced_stats']
        END) AS table_name
    FROM covered_seasons
), loaded AS (
    SELECT 'raw_player_season_totals' AS table_name, season FROM ingest_modern_totals
    UNION ALL SELECT 'raw_team_season_records', season FROM ingest_modern_standings
    UNION ALL SELECT 'raw_player_basic_totals_old', season FROM ingest_legacy_totals
    UNION ALL SELECT 'raw_team_standings_old', season FROM ingest_legacy_standings
    UNION ALL SELECT 'raw_player_advanced_stats', season FROM ingest_advanced_stats
)
SELECT table_name, season, count(loaded.season) AS row_count, count(loaded.season) = 0 AS missing
FROM expected
LEFT JOIN loaded USING (table_name, season)
GROUP BY table_name, season
