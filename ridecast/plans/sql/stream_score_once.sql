-- with: decoded_messages AS asked, predicted
SELECT DISTINCT message_id, timestamp, status, prediction FROM predicted WHERE newest
