-- Cosine of every candidate of every query.
WITH p AS (SELECT doc_id, replace(title, '【自营好店】', '') AS title, hot FROM products),
t AS (SELECT doc_id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS toks FROM p),
tokens AS (SELECT doc_id, unnest(range(len(toks))) AS pos, unnest(toks) AS term FROM t WHERE len(toks) > 0),
tf AS (SELECT term, doc_id, count(*) AS tf FROM tokens GROUP BY term, doc_id),
w AS (SELECT term, ln(CAST((SELECT count(*) FROM products) AS DOUBLE) / sum(tf)) AS weight FROM tf GROUP BY term),
post AS (SELECT tf.term, tf.doc_id, tf.tf, w.weight FROM tf JOIN w USING (term)),
q AS (SELECT query_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS toks FROM search_queries),
qt AS (SELECT query_id, len(toks) AS n_tokens, len(list_distinct(toks)) AS n_terms,
              unnest(list_distinct(toks)) AS term FROM q WHERE len(toks) > 0),
norms AS (SELECT doc_id, sqrt(sum(weight * weight)) AS norm FROM post GROUP BY doc_id)
SELECT qt.query_id, post.doc_id,
       CASE WHEN n.norm <> 0 THEN sum(post.weight) / sqrt(max(qt.n_terms)) / n.norm END AS score
FROM qt JOIN post USING (term) JOIN norms n USING (doc_id) GROUP BY qt.query_id, post.doc_id, n.norm
