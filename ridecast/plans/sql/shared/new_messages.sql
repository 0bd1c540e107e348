-- with: decoded_messages
SELECT * FROM decoded_messages
WHERE message_id >= (
    SELECT min(message_id) FROM decoded_messages WHERE timestamp >= TIMESTAMP '2020-01-22'
)
