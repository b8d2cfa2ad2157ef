SELECT
    slug, season,
    count(*) FILTER (NOT is_combined_totals) AS team_lines,
    (sum(games_played) FILTER (NOT is_combined_totals))::BIGINT AS team_games,
    (sum(minutes_played) FILTER (NOT is_combined_totals))::BIGINT AS team_minutes,
    max(games_played) FILTER (is_combined_totals) AS combined_games,
    max(minutes_played) FILTER (is_combined_totals) AS combined_minutes,
    CASE
        WHEN team_lines = count(*) THEN 'no_combined_line'
        WHEN team_lines = 0 THEN 'no_team_lines'
        WHEN list_count([team_games, team_minutes, combined_games, combined_minutes]) < 4 THEN 'incomplete'
        WHEN (team_games, team_minutes) = (combined_games, combined_minutes) THEN 'ok'
        ELSE 'mismatch'
    END AS status
FROM current_lines
GROUP BY slug, season
HAVING bool_or(is_combined_totals) OR count(*) > 1
