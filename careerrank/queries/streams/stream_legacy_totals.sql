SELECT * FROM ingest_legacy_totals
