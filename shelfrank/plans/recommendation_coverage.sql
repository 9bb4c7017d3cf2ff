-- Authors, authors with recommendations, their share, and min/mean/max recommendation counts.
WITH ul AS (SELECT DISTINCT n.user_id, l.label FROM notes n JOIN note_labels l USING (note_id)
            WHERE l.label IS NOT NULL),
cand AS (SELECT DISTINCT ul.user_id, l.note_id FROM ul JOIN note_labels l ON l.label = ul.label),
recs AS (SELECT c.user_id, c.note_id FROM cand c
         WHERE NOT EXISTS (SELECT 1 FROM notes n WHERE n.note_id = c.note_id AND n.user_id = c.user_id)),
per_user AS (SELECT user_id, count(*) AS n FROM recs GROUP BY user_id),
authors AS (SELECT count(DISTINCT user_id) AS n_authors FROM notes)
SELECT CAST(authors.n_authors AS BIGINT) AS n_authors, CAST(count(*) AS BIGINT) AS n_with_recs,
       count(*) / authors.n_authors AS share_with_recs,
       CAST(min(n) AS BIGINT) AS min_recs, avg(n) AS mean_recs, CAST(max(n) AS BIGINT) AS max_recs
FROM per_user, authors GROUP BY authors.n_authors
