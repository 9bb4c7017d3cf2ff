-- One text line per lists row: id, tab, whole-number score.
SELECT l.list_id || chr(9) || CAST(coalesce(c.n, 0) AS BIGINT) AS line
FROM lists l
LEFT JOIN (SELECT list_id, count(*) AS n FROM list_media
           WHERE media_type IN ('1', '2', '3') GROUP BY list_id) c USING (list_id)
