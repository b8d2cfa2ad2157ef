SELECT
    t.player_id, t.player_name, t.season,
    CASE WHEN t.season >= '1996-97' THEN t.team_key END AS team_id,
    t.games_played, COLUMNS('_per_game$'),
    per, ts_pct, usg_pct, win_shares, ws_per_48, bpm, vorp
FROM unify_totals AS t
LEFT JOIN stage_advanced_stats AS a
    ON a.season = t.season
    AND if(t.season >= '1996-97', t.player_name_key, t.player_id) = if(a.season >= '1996-97', a.player_name_key, a.slug)
QUALIFY row_number() OVER (
    PARTITION BY t.player_id, t.season
    ORDER BY coalesce(a.player_name = t.player_name, false) DESC, a.player_name NULLS LAST
) = 1
