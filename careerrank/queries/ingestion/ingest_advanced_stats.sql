SELECT
    slug, name, season, team,
    list_aggregate(positions, 'string_agg', ',') AS positions,
    age, games_played, minutes_played,
    if(
        isnan(COLUMNS('rating|percentage|shares|plus_minus|replacement')),
        NULL,
        COLUMNS('rating|percentage|shares|plus_minus|replacement')
    )
FROM current_lines
QUALIFY row_number() OVER (
    PARTITION BY name, season ORDER BY is_combined_totals DESC, games_played DESC NULLS LAST, slug, team NULLS LAST
) = 1
