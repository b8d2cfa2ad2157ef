SELECT 'season_fact' AS table_name, count(*) AS row_count FROM build_season_fact
UNION ALL SELECT 'player_seasons', count(*) FROM unify_totals
UNION ALL SELECT 'links', count(DISTINCT (old_player_id, modern_player_id)) FROM link_careers
UNION ALL SELECT 'prime_seasons', count(*) FROM prime_seasons
UNION ALL SELECT 'careers', count(*) FROM career_scores
