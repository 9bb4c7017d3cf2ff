-- Rows whose clean title or hot holds a tab, CR or newline.
WITH p AS (SELECT doc_id, replace(title, '【自营好店】', '') AS title, hot FROM products)
SELECT doc_id, CASE WHEN regexp_matches(title, '[\t\r\n]') THEN 'title' ELSE 'hot' END AS reason
FROM p WHERE coalesce(regexp_matches(title, '[\t\r\n]'), false) OR coalesce(regexp_matches(hot, '[\t\r\n]'), false)
