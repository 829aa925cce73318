-- Every window of every item is held against the words at every place of every document.
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
runs AS MATERIALIZED (
    SELECT doc_id, item_id, n_words, place, list(word) OVER ahead AS run
    FROM (
        SELECT *, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM (SELECT *, row_number() OVER () AS number FROM worded)
    )
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
windows AS (
    SELECT item_id, run FROM runs WHERE doc_id IS NULL AND place <= greatest(n_words - 10, 0)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(run))) AS hit
    FROM (
        SELECT doc_id, place, run[:size] AS run
        FROM (SELECT *, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS size FROM runs)
    )
    JOIN windows USING (run)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
