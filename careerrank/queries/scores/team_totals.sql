SELECT
    team_key, season, sum(win_shares)::DECIMAL(18, 2) AS team_win_shares, win_pct,
    records.season IS NOT NULL AS has_record
FROM enrich_seasons
JOIN unify_totals USING (player_id, season)
LEFT JOIN unify_standings AS records USING (team_key, season)
WHERE win_shares IS NOT NULL AND team_key IS NOT NULL
GROUP BY ALL
