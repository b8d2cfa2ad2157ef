SELECT request_id, requested_at, career_details.* EXCLUDE (request_id)
FROM career_details
JOIN distinct_requests USING (request_id)
