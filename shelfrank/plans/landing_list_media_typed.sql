-- Ok list media lines with fields 0 to 5 as text.
WITH s AS (SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM raw_lines WHERE source = 'list_media')
SELECT file_name, line_no, f[1] AS media_id, f[2] AS list_id, f[3] AS media_type,
       f[4] AS payload_1, f[5] AS payload_2, f[6] AS payload_3
FROM s WHERE len(f) >= 6
