WITH contested AS (
    SELECT *, count(*) OVER (PARTITION BY season, advanced_name) AS claimants FROM near_name_matches
)
SELECT
    player_id,
    first(advanced_name ORDER BY season DESC, advanced_name DESC) AS corrected_name,
    min(slug) AS slug,
    count(DISTINCT season) AS unmatched_seasons
FROM contested
ANTI JOIN name_fixes USING (player_id)
GROUP BY player_id
HAVING count(DISTINCT contested.slug) = 1 AND max(claimants) = 1
