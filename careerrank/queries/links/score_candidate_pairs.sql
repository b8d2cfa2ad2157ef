WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY name_key) AS key_records, count(*) OVER () AS all_records
    FROM boundary_records
), pairs AS (
    SELECT
        o.player_id AS old_player_id, TRY_CAST(m.player_id AS BIGINT) AS modern_player_id,
        o.player_name AS name_old, m.player_name AS name_modern, o.end_year AS year_old, m.end_year AS year_modern,
        name_key, o.key_records, o.key_records / o.all_records AS term_frequency,
        abs(year_modern - year_old) AS year_gap,
        (0.6 / 0.4) * (0.95 / term_frequency)
            * CASE WHEN year_gap <= 1 THEN 0.85 / 0.3 WHEN year_gap <= 3 THEN 0.002 / 0.3 ELSE 0.0003 / 0.4 END AS odds
    FROM counted AS o
    JOIN counted AS m USING (name_key)
    WHERE o.side = 'old' AND m.side = 'modern'
)
SELECT * EXCLUDE (odds), odds / (1 + odds) AS match_probability FROM pairs
