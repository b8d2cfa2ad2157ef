WITH RECURSIVE edges AS (
    SELECT 'old' AS side, old_player_id AS player_id, 'modern' AS far_side, modern_player_id::VARCHAR AS far_id
    FROM link_careers
    UNION
    SELECT 'modern', modern_player_id::VARCHAR, 'old', old_player_id FROM link_careers
), reached AS (
    SELECT 'modern' AS side, modern_player_id::VARCHAR AS player_id, modern_player_id AS origin FROM link_careers
    UNION
    SELECT far_side, far_id, origin FROM reached JOIN edges USING (side, player_id)
), members AS (
    SELECT side, player_id, min(origin) AS cluster_id FROM reached GROUP BY side, player_id
)
SELECT
    *,
    count(*) FILTER (side = 'old') OVER (PARTITION BY cluster_id) AS old_ids,
    count(*) FILTER (side = 'modern') OVER (PARTITION BY cluster_id) AS modern_ids,
    old_ids > 1 OR modern_ids > 1 AS ambiguous
FROM members
