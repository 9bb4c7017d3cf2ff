-- Active users' feed lines as expiring keys; the greatest line_no of a key wins.
WITH f AS (SELECT line_no, regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id, value FROM rec_feed),
a AS (SELECT DISTINCT regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id FROM active_users)
SELECT user_id || '_rec' AS key, arg_max(value, line_no) AS value, CAST(52200 AS BIGINT) AS ttl_seconds
FROM f WHERE user_id IN (SELECT user_id FROM a WHERE user_id <> '') GROUP BY user_id
