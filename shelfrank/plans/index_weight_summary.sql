-- Documents, tokens, terms, postings, negative and zero weights.
WITH p AS (SELECT doc_id, replace(title, '【自营好店】', '') AS title, hot FROM products),
t AS (SELECT doc_id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS toks FROM p),
tokens AS (SELECT doc_id, unnest(range(len(toks))) AS pos, unnest(toks) AS term FROM t WHERE len(toks) > 0),
tf AS (SELECT term, doc_id, count(*) AS tf FROM tokens GROUP BY term, doc_id),
w AS (SELECT term, ln(CAST((SELECT count(*) FROM products) AS DOUBLE) / sum(tf)) AS weight FROM tf GROUP BY term),
post AS (SELECT tf.term, tf.doc_id, tf.tf, w.weight FROM tf JOIN w USING (term))
SELECT CAST((SELECT count(*) FROM products) AS BIGINT) AS n_docs,
       CAST((SELECT count(*) FROM tokens) AS BIGINT) AS n_tokens,
       CAST((SELECT count(DISTINCT term) FROM post) AS BIGINT) AS n_terms,
       CAST((SELECT count(*) FROM post) AS BIGINT) AS n_postings,
       CAST((SELECT count(*) FROM w WHERE weight < 0) AS BIGINT) AS n_negative,
       CAST((SELECT count(*) FROM w WHERE weight = 0) AS BIGINT) AS n_zero
