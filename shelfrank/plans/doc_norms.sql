-- Per distinct doc id: distinct term count and sqrt of summed squared weights (0 without terms).
WITH p AS (SELECT doc_id, replace(title, '【自营好店】', '') AS title, hot FROM products),
t AS (SELECT doc_id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS toks FROM p),
tokens AS (SELECT doc_id, unnest(range(len(toks))) AS pos, unnest(toks) AS term FROM t WHERE len(toks) > 0),
tf AS (SELECT term, doc_id, count(*) AS tf FROM tokens GROUP BY term, doc_id),
w AS (SELECT term, ln(CAST((SELECT count(*) FROM products) AS DOUBLE) / sum(tf)) AS weight FROM tf GROUP BY term),
post AS (SELECT tf.term, tf.doc_id, tf.tf, w.weight FROM tf JOIN w USING (term))
SELECT d.doc_id, CAST(coalesce(x.n_terms, 0) AS BIGINT) AS n_terms, coalesce(x.norm, 0.0) AS norm
FROM (SELECT DISTINCT doc_id FROM products) d
LEFT JOIN (SELECT doc_id, count(*) AS n_terms, sqrt(sum(weight * weight)) AS norm FROM post GROUP BY doc_id) x USING (doc_id)
