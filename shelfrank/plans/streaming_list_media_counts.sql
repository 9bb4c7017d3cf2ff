-- Valid media count per list id.
SELECT list_id, CAST(count(*) AS BIGINT) AS n FROM list_media
WHERE media_type IN ('1', '2', '3') GROUP BY list_id
