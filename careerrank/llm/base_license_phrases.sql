WITH split AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM split
), labelled AS (
    SELECT doc_id, start,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER later = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER later = 'public' AND lead(word, 2) OVER later = 'license'
                THEN 'gpl' END AS label
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY start)
), found AS (
    SELECT doc_id, count(*) AS places, min(start) AS first_word, max(start) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM labelled WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
