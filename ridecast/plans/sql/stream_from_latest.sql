-- with: new_messages AS asked, scored
SELECT message_id, timestamp, prediction FROM scored
