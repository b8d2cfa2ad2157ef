SELECT * EXCLUDE (pulled_at) FROM latest_modern_pulls
