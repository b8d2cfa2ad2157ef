SELECT * FROM peak_scores
