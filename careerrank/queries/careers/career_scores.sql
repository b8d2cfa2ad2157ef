SELECT
    canonical_player_id, named.player_name, count(*) AS prime_season_count,
    min(season) AS prime_span_start, max(season) AS prime_span_end,
    avg(COLUMNS('(peak_z|winning_z|era_score)')) AS "career_\1"
FROM prime_seasons
LEFT JOIN latest_names AS named USING (canonical_player_id)
GROUP BY ALL
