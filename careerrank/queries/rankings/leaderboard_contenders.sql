WITH points AS (
    SELECT *, round(peak_z, 9) AS p, round(winning_z, 9) AS w, round(era_score, 9) AS e, round(longevity_z, 9) AS l
    FROM export_career_scores
    WHERE peak_z + winning_z + era_score + longevity_z IS NOT NULL
)
SELECT
    a.player_id, a.player_name, a.peak_z, a.winning_z, a.era_score, a.longevity_z,
    count(b.player_id)::INTEGER AS dominated_by
FROM points AS a
LEFT JOIN points AS b
    ON b.p >= a.p AND b.w >= a.w AND b.e >= a.e AND b.l >= a.l AND [b.p, b.w, b.e, b.l] <> [a.p, a.w, a.e, a.l]
GROUP BY ALL
HAVING dominated_by < 100
