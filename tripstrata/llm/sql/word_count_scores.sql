-- The columns of language_model_scores that follow from word counts alone.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(CAST(doc_id AS VARCHAR), '') AS digits,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
), crc32_steps AS (
    SELECT row_no, digits, 0 AS bits_done, 4294967295 AS state FROM texts
    UNION ALL
    SELECT row_no, digits, bits_done + 1,
           xor(state >> 1, 3988292384 * (xor(state, ascii(digits[bits_done // 8 + 1]) >> (bits_done % 8)) & 1))
    FROM crc32_steps WHERE bits_done < 8 * length(digits)
), folds AS (
    SELECT row_no, xor(state, 4294967295) % 5 = 1 AS held_out FROM crc32_steps WHERE bits_done = 8 * length(digits)
), tokens AS (
    SELECT row_no, doc_id, held_out, unnest(regexp_extract_all(body, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM texts JOIN folds USING (row_no)
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY ALL
), totals AS (
    SELECT CAST(coalesce(sum(uses), 0) AS BIGINT) AS train_tokens, count(*) AS train_words FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       sum(log10((coalesce(uses, 0) + 0.5e0) / (train_tokens + 0.5e0 * (train_words + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, train_tokens
