-- The payload a media row's type points to; other types drop.
SELECT media_id, list_id, media_type,
       CASE media_type WHEN '1' THEN payload_1 WHEN '2' THEN payload_2 ELSE payload_3 END AS payload
FROM list_media
WHERE media_type IN ('1', '2', '3')
