WITH compared AS (
    SELECT
        t.player_id, t.player_name, t.season, slug, t.games_played, a.games_played AS advanced_games,
        (t.games_played * min_per_game)::DECIMAL(16, 1) AS minutes, minutes_played AS advanced_minutes,
        coalesce(t.games_played != a.games_played, false) AS games_differ,
        coalesce(20 * abs(minutes - minutes_played) > abs(t.games_played), false) AS minutes_differ
    FROM unify_totals AS t
    JOIN stage_advanced_stats AS a
        ON a.season = t.season
        AND if(t.season >= '1996-97', t.player_name_key, t.player_id)
            = if(a.season >= '1996-97', a.player_name_key, slug)
    QUALIFY row_number() OVER (
        PARTITION BY t.player_id, t.season
        ORDER BY coalesce(a.player_name = t.player_name, false) DESC, a.player_name NULLS LAST
    ) = 1
)
SELECT * FROM compared WHERE games_differ OR minutes_differ
