-- Label paths per author and non-NULL label.
SELECT n.user_id, l.label, CAST(count(*) AS BIGINT) AS n
FROM notes n JOIN note_labels l USING (note_id)
WHERE l.label IS NOT NULL
GROUP BY n.user_id, l.label
