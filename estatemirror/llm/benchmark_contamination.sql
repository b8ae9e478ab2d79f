WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, size, array_to_string(words[place : place + size - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 13) AS size, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS place
          FROM texts WHERE doc_id IS NULL AND len(words) > 0)
), phrases AS (
    SELECT doc_id, size, unnest(places) AS place,
           unnest([array_to_string(words[p : p + size - 1], ' ') FOR p IN places]) AS phrase
    FROM (SELECT *, generate_series(1, len(words) - size + 1) AS places
          FROM texts, (SELECT DISTINCT size FROM windows) WHERE doc_id IS NOT NULL)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word FROM phrases JOIN windows USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
