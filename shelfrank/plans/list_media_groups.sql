-- Valid media entries per list id, sorted by type then payload (NULL first), and their count.
SELECT list_id,
       list({'media_type': media_type,
             'payload': CASE media_type WHEN '1' THEN payload_1 WHEN '2' THEN payload_2 ELSE payload_3 END}
            ORDER BY media_type,
                     CASE media_type WHEN '1' THEN payload_1 WHEN '2' THEN payload_2 ELSE payload_3 END NULLS FIRST) AS media,
       CAST(count(*) AS BIGINT) AS n
FROM list_media
WHERE media_type IN ('1', '2', '3')
GROUP BY list_id
