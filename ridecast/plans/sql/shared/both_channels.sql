-- with: decoded_messages
SELECT 'batch' AS channel, * RENAME (request_id AS source_id)
FROM ride_requests
WHERE timestamp IS NOT NULL
UNION ALL BY NAME
SELECT DISTINCT 'stream' AS channel, * RENAME (message_id AS source_id) FROM decoded_messages
