-- Every feed line as an expiring key; the greatest line_no of a key wins.
WITH f AS (SELECT line_no, regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id, value FROM rec_feed)
SELECT user_id || '_rec' AS key, arg_max(value, line_no) AS value, CAST(52200 AS BIGINT) AS ttl_seconds
FROM f GROUP BY user_id
