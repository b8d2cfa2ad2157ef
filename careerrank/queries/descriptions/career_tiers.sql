SELECT
    player_id, player_name,
    CASE WHEN peak_z >= 3 THEN 'elite' WHEN peak_z >= 1.5 THEN 'strong' ELSE 'solid' END AS peak_tier,
    CASE WHEN winning_z >= 3 THEN 'elite' WHEN winning_z >= 1.5 THEN 'strong' ELSE 'solid' END AS winning_tier,
    CASE WHEN era_score >= 3 THEN 'elite' WHEN era_score >= 1.5 THEN 'strong' ELSE 'solid' END AS era_tier,
    CASE WHEN longevity_z >= 3 THEN 'long' WHEN longevity_z >= 1 THEN 'durable' ELSE 'short' END AS longevity_tier
FROM export_career_scores
