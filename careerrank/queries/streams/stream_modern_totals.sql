SELECT * FROM latest_modern_pulls
