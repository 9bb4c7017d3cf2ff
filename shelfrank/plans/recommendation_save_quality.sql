-- Per user, how many of the ten best recommendations the user saved in a list of their own.
WITH ul AS (SELECT DISTINCT n.user_id, l.label FROM notes n JOIN note_labels l USING (note_id)
            WHERE l.label IS NOT NULL),
cand AS (SELECT DISTINCT ul.user_id, l.note_id FROM ul JOIN note_labels l ON l.label = ul.label),
recs AS (SELECT c.user_id, c.note_id FROM cand c
         WHERE NOT EXISTS (SELECT 1 FROM notes n WHERE n.note_id = c.note_id AND n.user_id = c.user_id)),
s AS (SELECT note_id,
             CASE WHEN content IS NULL THEN NULL
                  WHEN length(content) = 0 THEN CAST('-inf' AS DOUBLE)
                  ELSE ln(length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) / 5
             END AS score
      FROM notes),
best AS (SELECT note_id, max(score) AS score FROM s WHERE score IS NOT NULL GROUP BY note_id),
top AS (
  SELECT r.user_id, r.note_id FROM recs r LEFT JOIN best b USING (note_id)
  QUALIFY row_number() OVER (PARTITION BY r.user_id ORDER BY b.score DESC NULLS LAST, r.note_id) <= 10),
saved AS (
  SELECT DISTINCT l.user_id, TRY_CAST(m.payload_2 AS BIGINT) AS note_id
  FROM list_media m JOIN lists l USING (list_id)
  WHERE m.media_type = '2' AND CAST(TRY_CAST(m.payload_2 AS BIGINT) AS VARCHAR) = m.payload_2
    AND NOT EXISTS (SELECT 1 FROM notes n WHERE n.user_id = l.user_id AND n.note_id = TRY_CAST(m.payload_2 AS BIGINT))),
t AS (SELECT user_id, count(*) AS recommended FROM top GROUP BY user_id),
n AS (SELECT user_id, count(*) AS saved FROM saved GROUP BY user_id),
h AS (SELECT user_id, count(*) AS hits FROM top JOIN saved USING (user_id, note_id) GROUP BY user_id)
SELECT user_id, recommended, saved, coalesce(hits, 0) AS hits,
       coalesce(hits, 0) / recommended::DOUBLE AS precision, coalesce(hits, 0) / saved::DOUBLE AS recall
FROM t JOIN n USING (user_id) LEFT JOIN h USING (user_id)
