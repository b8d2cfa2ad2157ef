SELECT DISTINCT teamid AS team_id, season, wins, losses, if(isnan(winpct), NULL, winpct) AS win_pct
FROM modern_standings_feed
WHERE season IN (SELECT season FROM covered_seasons WHERE modern)
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY teamid, season)
