-- Feed lines whose trimmed user id is active.
WITH f AS (SELECT line_no, regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id, value FROM rec_feed),
a AS (SELECT DISTINCT regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id FROM active_users)
SELECT line_no, user_id, value FROM f WHERE user_id IN (SELECT user_id FROM a WHERE user_id <> '')
