WITH cut AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut
),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
),
repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY row_no, three) > 1), range(3) t (step)
    GROUP BY row_no
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(list_filter(words, lambda word: regexp_full_match(
            lower(word),
            'a|an|and|are|as|at|be|by|for|from|have|in|is|it|not|of|on|or|that|the|this|to|was|with|'
            || 'als|auf|das|dem|den|der|des|die|ein|eine|für|ist|mit|nicht|sich|und|von|zu|'
            || 'au|avec|dans|de|du|elle|en|est|et|il|la|le|les|ne|pas|pour|que|qui|sur|un|une|'
            || 'al|con|del|el|es|las|lo|los|no|para|por|se|su|una|y|'
            || 'ao|com|da|do|dos|e|em|na|não|o|os|um|uma'
        ) AND word IN (lower(word), upper(word), upper(word[1]) || lower(word[2:]))
        )) AS n_stop_words,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len(list_filter(lines, lambda line: regexp_matches(line, '^\s*[-*•‣◦]\s'))) AS n_bullets,
        len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)\s?$'))) AS n_ellipses
    FROM cut
    LEFT JOIN repeats USING (row_no)
),
judged AS (
    SELECT
        *,
        concat_ws(
            ',',
            CASE WHEN n_words < 50 THEN 'n_words' END,
            CASE WHEN 2 * n_repeat_words > n_words THEN 'repeat_word_ratio' END,
            CASE
                WHEN n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 12 * n_words
                THEN 'mean_word_length'
            END,
            CASE WHEN 10 * n_symbols > n_words THEN 'symbol_ratio' END,
            CASE WHEN n_words = 0 OR 100 * n_stop_words < 3 * n_words THEN 'stop_word_ratio' END,
            CASE WHEN 2 * n_dup_lines > n_lines THEN 'dup_line_ratio' END,
            CASE WHEN 10 * n_bullets > 9 * n_lines THEN 'bullet_line_ratio' END,
            CASE WHEN 2 * n_ellipses > n_lines THEN 'ellipsis_line_ratio' END
        ) AS failed_rules
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    failed_rules = '' AS kept,
    failed_rules
FROM judged
