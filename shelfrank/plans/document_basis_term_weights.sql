-- ln(N / df + 1) per term, df the distinct doc ids holding it.
WITH p AS (SELECT doc_id, replace(title, '【自营好店】', '') AS title, hot FROM products),
t AS (SELECT doc_id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS toks FROM p),
tokens AS (SELECT doc_id, unnest(range(len(toks))) AS pos, unnest(toks) AS term FROM t WHERE len(toks) > 0)
SELECT term, CAST(count(DISTINCT doc_id) AS BIGINT) AS df,
       ln(CAST((SELECT count(*) FROM products) AS DOUBLE) / count(DISTINCT doc_id) + 1) AS weight
FROM tokens GROUP BY term
