-- with: decoded_messages AS asked, predicted
SELECT date_trunc('hour', timestamp) AS hour_start,
       count(*) AS messages,
       count(prediction) AS scored,
       count(*) - count(prediction) AS unscorable,
       avg(prediction) AS mean_prediction,
       max(prediction) AS max_prediction
FROM predicted
WHERE newest
GROUP BY hour_start
