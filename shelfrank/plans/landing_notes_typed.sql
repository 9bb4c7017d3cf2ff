-- Ok note lines with fields 0, 1, 4, 9 and 12 as text.
WITH s AS (SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM raw_lines WHERE source = 'notes')
SELECT file_name, line_no, f[1] AS note_id, f[2] AS user_id, f[5] AS content, f[10] AS rating, f[13] AS update_time
FROM s WHERE len(f) >= 13
