-- Texts of queries with terms but no candidate product, with how often each was asked.
WITH p AS (SELECT doc_id, replace(title, '【自营好店】', '') AS title FROM products),
t AS (SELECT doc_id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS toks FROM p),
terms AS (SELECT DISTINCT unnest(toks) AS term FROM t WHERE len(toks) > 0),
q AS (SELECT query_id, text, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS toks FROM search_queries),
hit AS (SELECT DISTINCT q.query_id FROM q, unnest(q.toks) AS u(term) JOIN terms USING (term))
SELECT text, CAST(count(*) AS BIGINT) AS n_asked FROM q
WHERE len(toks) > 0 AND query_id NOT IN (SELECT query_id FROM hit)
GROUP BY text
