-- Feed lines with user ids trimmed of characters up to U+0020.
SELECT line_no, regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id, value FROM rec_feed
