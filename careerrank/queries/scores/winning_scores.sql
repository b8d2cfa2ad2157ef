WITH shares AS (
    SELECT
        player_id, e.player_name, season, team_key, team_win_shares,
        win_shares::DOUBLE / nullif(team_win_shares, 0)::DOUBLE * win_pct::DOUBLE AS winning_impact_raw
    FROM enrich_seasons AS e
    JOIN unify_totals USING (player_id, season)
    JOIN team_totals USING (team_key, season)
    WHERE win_shares IS NOT NULL AND has_record
)
SELECT
    *,
    CASE WHEN max(winning_impact_raw) OVER peers - min(winning_impact_raw) OVER peers > 1e-14
        THEN (winning_impact_raw - avg(winning_impact_raw) OVER peers) / stddev_samp(winning_impact_raw) OVER peers
    END AS winning_z
FROM shares
WINDOW peers AS (PARTITION BY season)
