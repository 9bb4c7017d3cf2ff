-- Per non-NULL label: distinct notes carrying it and distinct authors of those notes.
WITH ln AS (SELECT DISTINCT note_id, label FROM note_labels WHERE label IS NOT NULL),
ua AS (SELECT DISTINCT n.user_id, ln.label FROM notes n JOIN ln USING (note_id))
SELECT ln.label, CAST(count(*) AS BIGINT) AS n_notes,
       CAST(coalesce((SELECT count(*) FROM ua WHERE ua.label = ln.label), 0) AS BIGINT) AS n_authors
FROM ln GROUP BY ln.label
