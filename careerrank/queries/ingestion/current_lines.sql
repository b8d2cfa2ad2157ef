SELECT DISTINCT *
FROM advanced_feed
WHERE season IN (SELECT season FROM covered_seasons)
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY slug, season, team, is_combined_totals)
