-- Each week's ten search terms that rose most against the week before.
WITH terms AS (
  SELECT date_trunc('week', submitted_at)::DATE AS week_start,
         unnest(list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'))) AS term
  FROM search_queries),
counts AS (SELECT week_start, term, count(*) AS searches FROM terms GROUP BY week_start, term),
risen AS (
  SELECT c.week_start, c.term, c.searches, coalesce(p.searches, 0) AS previous_searches
  FROM counts c LEFT JOIN counts p ON p.term = c.term AND p.week_start = c.week_start - 7
  WHERE c.searches > coalesce(p.searches, 0))
SELECT week_start,
       CAST(row_number() OVER (PARTITION BY week_start
                               ORDER BY searches - previous_searches DESC, searches DESC, term) AS INTEGER) AS rank,
       term, searches, previous_searches
FROM risen QUALIFY rank <= 10
