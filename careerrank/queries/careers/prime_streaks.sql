WITH years AS (
    SELECT DISTINCT canonical_player_id AS id, season, season[:4]::INTEGER AS year FROM prime_seasons
), starts AS (
    SELECT * FROM years AS y WHERE NOT EXISTS (FROM years WHERE id = y.id AND year = y.year - 1)
), ends AS (
    SELECT * FROM years AS y WHERE NOT EXISTS (FROM years WHERE id = y.id AND year = y.year + 1)
), streaks AS (
    SELECT
        id AS canonical_player_id, starts.season AS streak_start, min(ends.season) AS streak_end,
        min(ends.year - starts.year + 1) AS seasons
    FROM starts
    JOIN ends USING (id)
    WHERE ends.year >= starts.year
    GROUP BY id, starts.season
)
SELECT *, rank() OVER (PARTITION BY canonical_player_id ORDER BY seasons DESC, streak_start) = 1 AS is_longest
FROM streaks
