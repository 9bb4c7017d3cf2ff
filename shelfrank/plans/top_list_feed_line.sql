-- The top-10 list ranking as one line, whole scores printed with one decimal.
WITH s AS (
  SELECT l.list_id AS item_id, CAST(coalesce(c.n, 0) AS BIGINT) AS score
  FROM lists l
  LEFT JOIN (SELECT list_id, count(*) AS n FROM list_media
             WHERE media_type IN ('1', '2', '3') GROUP BY list_id) c USING (list_id)),
ranked AS (SELECT item_id, score, row_number() OVER (ORDER BY score DESC, item_id) AS rank FROM s)
SELECT 'default' || chr(9) || coalesce(string_agg(item_id || ':' || printf('%.1f', CAST(score AS DOUBLE)) || ':1', ',' ORDER BY rank), '') AS line
FROM ranked WHERE rank <= 10
