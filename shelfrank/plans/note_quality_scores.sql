-- Default quality per notes row: ln(UTF-16 length) / 5; empty is -inf, NULL stays NULL.
SELECT note_id AS item_id,
       CASE WHEN content IS NULL THEN NULL
            WHEN length(content) = 0 THEN CAST('-inf' AS DOUBLE)
            ELSE ln(length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) / 5
       END AS score,
       1 AS tag
FROM notes
