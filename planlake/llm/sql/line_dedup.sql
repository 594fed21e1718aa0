-- Holds for tables in which every document has an id of its own.
WITH lines AS (
    SELECT doc_id, unnest(cut) AS line, (generate_subscripts(cut, 1) - 1)::INT AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS cut FROM documents)
),
windows AS (
    SELECT
        doc_id,
        line_no AS first_line,
        lead(line_no, 2) OVER w AS last_line,
        [line, lead(line) OVER w, lead(line, 2) OVER w] AS three
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW w AS (PARTITION BY doc_id ORDER BY line_no)
),
covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS line_no
    FROM (
        FROM windows
        WHERE last_line IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY three ORDER BY doc_id, first_line) > 1
    )
),
cleaned AS (
    SELECT
        l.doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY l.line_no) FILTER (c.doc_id IS NULL), '') AS text,
        list(l.line_no ORDER BY l.line_no) FILTER (c.doc_id IS NOT NULL) AS removed
    FROM lines l
    LEFT JOIN covered c ON l.doc_id = c.doc_id AND l.line_no = c.line_no
    GROUP BY l.doc_id
)
SELECT
    doc_id,
    cleaned.text,
    coalesce(array_to_string(removed, ','), '') AS removed_lines,
    coalesce(len(removed), 0) AS n_removed_lines
FROM documents
LEFT JOIN cleaned USING (doc_id)
