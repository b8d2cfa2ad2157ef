WITH delivered AS (
    SELECT 'modern_player_feed' AS feed, season, [player_id::VARCHAR] AS id, pulled_at, team_id IS NULL AS teamless
    FROM modern_player_feed
    UNION ALL
    SELECT 'modern_standings_feed', season, [teamid::VARCHAR], pulled_at, teamid IS NULL FROM modern_standings_feed
    UNION ALL
    SELECT 'legacy_stint_feed', season, [slug, team], pulled_at, team IS NULL FROM legacy_stint_feed
    UNION ALL
    SELECT 'legacy_standings_feed', season, [team], pulled_at, team IS NULL FROM legacy_standings_feed
    UNION ALL
    SELECT
        'advanced_feed', season, [slug, team, is_combined_totals::VARCHAR], pulled_at,
        team IS NULL AND NOT is_combined_totals
    FROM advanced_feed
), dated AS (
    SELECT *, min(pulled_at) OVER (PARTITION BY feed, season, id) AS first_pull FROM delivered
)
SELECT
    feed, season,
    count(*) AS row_count,
    count(DISTINCT id) AS current_rows,
    count(*) - count(DISTINCT (id, pulled_at)) AS copies,
    count(DISTINCT (id, pulled_at)) - count(DISTINCT id) AS superseded,
    count(DISTINCT id) FILTER (first_pull >= TIMESTAMPTZ '2026-09-01 00:00:00+00') AS late_keys,
    count(*) FILTER (teamless) AS teamless_rows,
    modern IS NOT NULL AND (feed = 'advanced_feed' OR starts_with(feed, 'modern') = modern) AS expected
FROM dated
LEFT JOIN covered_seasons USING (season)
GROUP BY feed, season, modern
