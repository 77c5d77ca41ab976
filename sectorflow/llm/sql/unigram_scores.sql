-- Each text under smoothed counts of the words and ends of the documents that are not held out.
WITH RECURSIVE checksums AS (
    -- CRC-32 of the id's digits, a bit at a time.
    SELECT doc_id, 0 AS n_bits, 4294967295 AS crc FROM documents
    UNION ALL
    SELECT doc_id, n_bits + 1, xor(
        crc >> 1,
        3988292384 * (xor(crc, ascii(CAST(doc_id AS TEXT)[n_bits // 8 + 1]) >> (n_bits % 8)) & 1)
    )
    FROM checksums WHERE n_bits < 8 * length(CAST(doc_id AS TEXT))
), folds AS (
    SELECT doc_id, xor(max_by(crc, n_bits), 4294967295) % 5 = 1 AS held_out
    FROM checksums GROUP BY ALL
), tokens AS MATERIALIZED (
    SELECT doc_id, held_out, translate(
        unnest(list_append(words, '')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS token
    FROM ${document_words} JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY ALL
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
    sum(log10(
        (coalesce(n, 0) + 0.5) / (SELECT coalesce(sum(n), 0) + 0.5 * (count(*) + 1) FROM counts)
    )) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
