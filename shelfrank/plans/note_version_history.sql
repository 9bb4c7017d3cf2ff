-- Each note's versions in order of time, the untimed one first, with the periods in which they were current.
WITH versions AS (
  SELECT note_id, update_time, any_value(user_id) AS user_id, first(content) AS content, first(rating) AS rating
  FROM notes GROUP BY note_id, update_time)
SELECT note_id, CAST(row_number() OVER in_time AS INTEGER) AS version, user_id, content, rating,
       update_time AS valid_from, lead(update_time) OVER in_time AS valid_to
FROM versions WINDOW in_time AS (PARTITION BY note_id ORDER BY update_time NULLS FIRST)
