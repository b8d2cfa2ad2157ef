WITH pieces AS (
    SELECT
        mix_id,
        unnest(string_split(replace(query_string, '+', ' '), '&')) AS piece,
        generate_subscripts(string_split(query_string, '&'), 1) AS place
    FROM weight_mixes
), given AS (
    SELECT
        mix_id,
        try(url_decode(split_part(piece, '=', 1))) AS name,
        regexp_replace(
            first(try(url_decode(regexp_extract(piece, '(?s)=(.*)', 1))) ORDER BY place), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'
        ) AS value
    FROM pieces
    GROUP BY mix_id, name
), valid AS (
    SELECT mix_id, name, least(greatest(coalesce(TRY_CAST(value AS DOUBLE), 0), 0), 100) AS weight
    FROM given
    WHERE regexp_full_match(value, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?')
)
SELECT
    mix_id,
    coalesce(max(weight) FILTER (name = 'peak'), 35) AS peak_weight,
    coalesce(max(weight) FILTER (name = 'win'), 30) AS winning_weight,
    coalesce(max(weight) FILTER (name = 'era'), 20) AS era_weight,
    coalesce(max(weight) FILTER (name = 'long'), 15) AS longevity_weight
FROM weight_mixes
LEFT JOIN valid USING (mix_id)
GROUP BY mix_id
