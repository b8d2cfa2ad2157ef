SELECT line.slug, line.season, line.name, kept.slug AS kept_slug, count(*) AS dropped_lines
FROM current_lines AS line
JOIN ingest_advanced_stats AS kept ON kept.season = line.season AND kept.name IS NOT DISTINCT FROM line.name
WHERE kept.slug <> line.slug
GROUP BY ALL
