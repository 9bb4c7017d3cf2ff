-- Per author, note ids of every notes row by update time (NULL last), then note id.
SELECT user_id, list(note_id ORDER BY update_time NULLS LAST, note_id) AS note_ids,
       CAST(count(*) AS BIGINT) AS n
FROM notes
GROUP BY user_id
