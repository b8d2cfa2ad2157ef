SELECT row_number() OVER (ORDER BY longevity_z DESC, player_name NULLS LAST)::INTEGER AS rank, player_name, longevity_z
FROM build_season_fact
WHERE longevity_z IS NOT NULL
GROUP BY player_name, longevity_z
QUALIFY rank <= 10
