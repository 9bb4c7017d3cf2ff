-- Strict whole-number rating plus the length score.
WITH r AS (
  SELECT note_id, content,
         regexp_replace(rating, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM notes)
SELECT note_id AS item_id,
       coalesce(CASE WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS INTEGER) END, 0)
       + CASE WHEN content IS NULL THEN NULL
              WHEN length(content) = 0 THEN CAST('-inf' AS DOUBLE)
              ELSE ln(length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) / 5
         END AS score,
       1 AS tag
FROM r
