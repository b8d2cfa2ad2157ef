-- Every career under every mix, and under the default weights with a null mix_id.
WITH mixes AS (
    SELECT * FROM parse_weight_mixes UNION ALL SELECT NULL, 35, 30, 20, 15
), blended AS (
    SELECT
        mix_id,
        careers.*,
        list_sum([
            peak_weight * peak_z, winning_weight * winning_z, era_weight * era_score, longevity_weight * longevity_z
        ]) / nullif(list_sum([
            if(peak_z IS NULL, 0, peak_weight), if(winning_z IS NULL, 0, winning_weight),
            if(era_score IS NULL, 0, era_weight), if(longevity_z IS NULL, 0, longevity_weight)
        ]), 0) AS composite
    FROM export_career_scores AS careers
    JOIN mixes ON true
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY mix_id ORDER BY round(composite, 9) DESC NULLS LAST, round(peak_z, 9) DESC, player_id
    ) AS rank
FROM blended
