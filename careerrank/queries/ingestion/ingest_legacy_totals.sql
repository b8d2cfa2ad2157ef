WITH stints AS (
    SELECT DISTINCT *
    FROM legacy_stint_feed
    WHERE season IN (SELECT season FROM covered_seasons WHERE NOT modern)
    QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY slug, season, team)
)
SELECT
    slug,
    first(name ORDER BY games_played DESC NULLS LAST, team NULLS LAST) AS name,
    season,
    first(team ORDER BY games_played DESC NULLS LAST, team NULLS LAST) AS team,
    coalesce(sum(games_played), 0)::BIGINT AS games_played,
    coalesce(sum(minutes_played), 0) / nullif(sum(games_played), 0) AS min_per_game,
    coalesce(sum(points), 0) / nullif(sum(games_played), 0) AS pts_per_game,
    coalesce(sum(offensive_rebounds::BIGINT + defensive_rebounds), 0) / nullif(sum(games_played), 0) AS reb_per_game,
    coalesce(sum(assists), 0) / nullif(sum(games_played), 0) AS ast_per_game,
    coalesce(sum(steals), 0) / nullif(sum(games_played), 0) AS stl_per_game,
    coalesce(sum(blocks), 0) / nullif(sum(games_played), 0) AS blk_per_game,
    coalesce(sum(turnovers), 0) / nullif(sum(games_played), 0) AS tov_per_game
FROM stints
GROUP BY slug, season
