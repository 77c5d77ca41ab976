-- The counts behind the base quality policy, and its verdict.
WITH docs AS MATERIALIZED (
    SELECT *, [line FOR line IN string_split(coalesce(text, ''), chr(10))
        IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM ${document_words}
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM windows WHERE len(passage) = 8
        QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
    )
    GROUP BY ALL
), counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM docs LEFT JOIN repeated USING (doc_id)
)
SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed FROM counts
