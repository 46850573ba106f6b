-- Each document without the words of 13-word windows that also occur under a smaller id.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
repeats AS (
    SELECT row_no, start
    FROM (SELECT *, unnest(range(1, len(words) - 11)) AS start FROM docs)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY array_to_string(words[start:start + 12], ' '))
),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN (SELECT row_no, unnest(range(start, start + 13)) AS place FROM repeats)
        USING (row_no, place)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_no)
