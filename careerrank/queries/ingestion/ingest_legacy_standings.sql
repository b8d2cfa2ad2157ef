SELECT DISTINCT team, season, wins, losses, wins / nullif(wins::BIGINT + losses, 0) AS win_pct
FROM legacy_standings_feed
WHERE season IN (SELECT season FROM covered_seasons WHERE NOT modern)
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY team, season)
