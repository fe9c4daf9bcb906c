-- Token counts, and each document's log10 probability under add-one word frequencies.
-- Expects documents to have a held_out column.
WITH tokens AS (
    SELECT line, doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        SELECT row_number() OVER () AS line, doc_id, held_out,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    )
),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
corpus AS (SELECT coalesce(sum(uses), 0)::BIGINT AS total, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, total AS train_tokens,
       sum(log10((coalesce(uses, 0) + 1) / (total + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), corpus
GROUP BY line, doc_id, held_out, total
