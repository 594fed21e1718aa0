WITH cut AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
ahead AS (
    SELECT
        *,
        list(word) OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS next_ten
    FROM (
        SELECT
            row_no, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM cut
    )
),
item_windows AS (
    SELECT id AS item_id, next_ten AS passage FROM ahead
    WHERE is_item AND (len(next_ten) = 10 OR place = 1)
),
hits AS (
    SELECT row_no, item_id, unnest(range(place, place + len(passage))) AS hit
    FROM (
        SELECT row_no, place, next_ten[1:width] AS passage
        FROM ahead, (SELECT DISTINCT len(passage) AS width FROM item_windows)
        WHERE NOT is_item
    )
    JOIN item_windows USING (passage)
),
overlap AS (
    SELECT
        row_no,
        count(DISTINCT hit) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits
    GROUP BY row_no
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    overlap.n_hit IS NOT NULL AS contaminated
FROM cut
LEFT JOIN overlap USING (row_no)
WHERE NOT is_item
