SELECT
    count(*) AS total_pairs,
    count(*) FILTER (match_probability >= 0.95) AS high,
    count(*) FILTER (match_probability >= 0.8 AND match_probability < 0.95) AS medium,
    count(*) FILTER (match_probability < 0.8) AS low
FROM link_careers
