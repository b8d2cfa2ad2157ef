SELECT DISTINCT
    player_id, player_name, season, team_id, gp,
    if(isnan(mins), NULL, mins) AS mp_pg, if(isnan(pts), NULL, pts) AS pts_pg, if(isnan(reb), NULL, reb) AS reb_pg,
    if(isnan(ast), NULL, ast) AS ast_pg, if(isnan(stl), NULL, stl) AS stl_pg, if(isnan(blk), NULL, blk) AS blk_pg,
    if(isnan(tov), NULL, tov) AS tov_pg, pulled_at
FROM modern_player_feed
WHERE season IN (SELECT season FROM covered_seasons WHERE modern)
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY player_id, season)
