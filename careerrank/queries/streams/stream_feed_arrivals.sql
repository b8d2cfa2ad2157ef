SELECT
    make_timestamp(epoch_us(pulled_at))::DATE AS pull_day,
    season,
    count(*) AS delivered,
    count(DISTINCT (slug, team, is_combined_totals, pulled_at)) AS distinct_lines,
    min(pulled_at) AS first_pull,
    max(pulled_at) AS last_pull
FROM advanced_feed
GROUP BY pull_day, season
