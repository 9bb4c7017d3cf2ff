-- Non-NULL note scores, as reloaded from their text export.
SELECT * FROM (
  SELECT note_id AS item_id,
         CASE WHEN content IS NULL THEN NULL
              WHEN length(content) = 0 THEN CAST('-inf' AS DOUBLE)
              ELSE ln(length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) / 5
         END AS score
  FROM notes) WHERE score IS NOT NULL
