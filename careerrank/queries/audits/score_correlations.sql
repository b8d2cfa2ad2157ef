WITH scores (place, score) AS (
    VALUES (1, 'peak_z'), (2, 'winning_z'), (3, 'era_score'), (4, 'longevity_z')
), pairs AS (
    SELECT x.score AS score_a, y.score AS score_b, x.place AS i, y.place AS j
    FROM scores AS x JOIN scores AS y ON x.place < y.place
), points AS (
    SELECT [peak_z, winning_z, era_score, longevity_z] AS point FROM export_career_scores
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY i, j ORDER BY a) + (count(*) OVER (PARTITION BY i, j, a) - 1) / 2 AS rank_a,
        rank() OVER (PARTITION BY i, j ORDER BY b) + (count(*) OVER (PARTITION BY i, j, b) - 1) / 2 AS rank_b
    FROM (SELECT i, j, round(point[i], 9) AS a, round(point[j], 9) AS b FROM pairs, points)
    WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT
    score_a, score_b, count(a) AS careers, avg(a) AS mean_a, avg(b) AS mean_b,
    stddev_samp(a) AS sd_a, stddev_samp(b) AS sd_b,
    if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS pearson,
    if(min(a) < max(a) AND min(b) < max(b), corr(rank_a, rank_b), NULL) AS spearman
FROM pairs LEFT JOIN ranked USING (i, j)
GROUP BY score_a, score_b
