-- Per term, (doc_id, weight) per occurrence sorted by doc id.
WITH p AS (SELECT doc_id, replace(title, '【自营好店】', '') AS title, hot FROM products),
t AS (SELECT doc_id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS toks FROM p),
tokens AS (SELECT doc_id, unnest(range(len(toks))) AS pos, unnest(toks) AS term FROM t WHERE len(toks) > 0),
tf AS (SELECT term, doc_id, count(*) AS tf FROM tokens GROUP BY term, doc_id),
w AS (SELECT term, ln(CAST((SELECT count(*) FROM products) AS DOUBLE) / sum(tf)) AS weight FROM tf GROUP BY term),
post AS (SELECT tf.term, tf.doc_id, tf.tf, w.weight FROM tf JOIN w USING (term)),
occ AS (SELECT tokens.term, tokens.doc_id, post.weight FROM tokens JOIN post USING (term, doc_id))
SELECT term, list({'doc_id': doc_id, 'weight': weight} ORDER BY doc_id) AS postings FROM occ GROUP BY term
