-- with: decoded_messages AS asked, predicted
SELECT message_id, timestamp, model_id, prediction
FROM predicted
WHERE scorable AND IF(timestamp < TIMESTAMP '2020-02-15', oldest, newest)
