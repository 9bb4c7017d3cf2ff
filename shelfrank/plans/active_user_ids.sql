-- Distinct non-empty trimmed active ids.
SELECT DISTINCT * FROM (SELECT regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id FROM active_users) WHERE user_id <> ''
