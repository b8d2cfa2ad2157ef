SELECT
    * EXCLUDE (name_key, key_records, term_frequency, year_gap),
    EXISTS (FROM link_reviews AS r WHERE r.verdict = 'same' AND r.name_old = p.name_old) AS manually_reviewed
FROM score_candidate_pairs AS p
ANTI JOIN (FROM link_reviews WHERE verdict = 'different') USING (old_player_id, modern_player_id)
