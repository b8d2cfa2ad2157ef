-- Each request once. An unknown mix becomes null, and a dotted capital I keeps its dot in lower case.
SELECT DISTINCT
    requests.* EXCLUDE (mix_id, search_term),
    known.mix_id,
    regexp_replace(
        lower(replace(coalesce(search_term, ''), chr(304), 'i' || chr(775))),
        '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'
    ) AS term
FROM site_requests AS requests
LEFT JOIN weight_mixes AS known ON known.mix_id = requests.mix_id
