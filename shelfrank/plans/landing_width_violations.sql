-- Landed lines shorter than their layout.
WITH s AS (SELECT source, file_name, line_no, len(string_split(regexp_replace(line, '\r$', ''), chr(9))) AS n, CASE source WHEN 'notes' THEN 13 WHEN 'note_labels' THEN 3 WHEN 'lists' THEN 9 WHEN 'list_media' THEN 6 WHEN 'products' THEN 4 END AS width FROM raw_lines)
SELECT source, file_name, line_no, CAST(n AS INTEGER) AS n_fields, CAST(width AS INTEGER) AS width
FROM s WHERE NOT coalesce(n >= width, false)
