-- Per products row: clean title, (term, weight) per occurrence in order, hot.
WITH p AS (SELECT row_number() OVER () AS rid, doc_id, replace(title, '【自营好店】', '') AS title, hot FROM products),
t AS (SELECT rid, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS toks FROM p),
tokens AS (SELECT rid, unnest(range(len(toks))) AS pos, unnest(toks) AS term FROM t WHERE len(toks) > 0),
w AS (SELECT term, ln(CAST((SELECT count(*) FROM products) AS DOUBLE) / count(*)) AS weight FROM tokens GROUP BY term),
v AS (SELECT tokens.rid, list({'term': tokens.term, 'weight': w.weight} ORDER BY tokens.pos) AS terms
      FROM tokens JOIN w USING (term) GROUP BY tokens.rid)
SELECT p.doc_id, p.title, coalesce(v.terms, []) AS terms, p.hot FROM p LEFT JOIN v USING (rid)
