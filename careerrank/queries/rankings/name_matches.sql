WITH names AS (
    SELECT player_id, lower(replace(coalesce(player_name, ''), chr(304), 'i' || chr(775))) AS name
    FROM export_career_scores
)
SELECT request_id, kind, mix_id, requests.player_id AS picked_id, names.player_id
FROM distinct_requests AS requests
JOIN names ON contains(name, term)
WHERE kind = 'search' OR kind = 'opponent' AND term <> ''
