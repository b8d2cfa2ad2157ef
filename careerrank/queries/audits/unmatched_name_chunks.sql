SELECT season, total, matched, unmatched, chunk, unmatched_names[100 * chunk - 99:100 * chunk] AS unmatched_names
FROM (
    SELECT *, unnest(generate_series(1, greatest((len(unmatched_names) + 99) // 100, 1))) AS chunk
    FROM coverage_by_season
)
