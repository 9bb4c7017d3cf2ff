-- Distinct terms of every query with its token and distinct-term counts.
WITH q AS (SELECT query_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS toks FROM search_queries)
SELECT query_id, unnest(list_distinct(toks)) AS term, CAST(len(toks) AS INTEGER) AS n_tokens,
       CAST(len(list_distinct(toks)) AS INTEGER) AS n_terms
FROM q WHERE len(toks) > 0
