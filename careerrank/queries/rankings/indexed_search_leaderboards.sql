SELECT * FROM search_leaderboards
