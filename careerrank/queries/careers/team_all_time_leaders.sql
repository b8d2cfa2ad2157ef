WITH totals AS (
    SELECT
        team_key, canonical_player_id, sum(winning_impact_raw) AS total_impact, count(*) AS seasons,
        min(season) AS first_season, max(season) AS last_season
    FROM winning_scores
    JOIN identity_map USING (player_id)
    WHERE winning_impact_raw IS NOT NULL
    GROUP BY team_key, canonical_player_id
)
SELECT
    team_key,
    row_number() OVER (
        PARTITION BY team_key ORDER BY round(total_impact, 9) DESC, canonical_player_id
    )::INTEGER AS rank,
    * EXCLUDE (team_key)
FROM totals
QUALIFY rank <= 5
