-- Valid media count per lists row, 0 without media.
SELECT l.list_id AS item_id, CAST(coalesce(c.n, 0) AS BIGINT) AS score, 1 AS tag
FROM lists l
LEFT JOIN (SELECT list_id, count(*) AS n FROM list_media
           WHERE media_type IN ('1', '2', '3') GROUP BY list_id) c USING (list_id)
