-- Parenthesised note tuples with NULL printed as null.
SELECT '(' || coalesce(CAST(note_id AS VARCHAR), 'null') || ',' || coalesce(content, 'null') || ','
       || coalesce(rating, 'null') || ','
       || coalesce(strftime(update_time, '%Y-%m-%d %H:%M:%S.%f'), 'null') || ')' AS line
FROM notes
