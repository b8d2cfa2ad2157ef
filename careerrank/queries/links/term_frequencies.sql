SELECT
    name_key,
    count(*) AS key_records,
    count(*) / (SELECT count(*) FROM boundary_records) AS term_frequency,
    count(*) FILTER (side = 'old') * count(*) FILTER (side = 'modern') AS pairs
FROM boundary_records
GROUP BY name_key
