-- with: requests AS asked, predicted
SELECT timestamp::DATE AS ds,
       count(*) AS fetched,
       count(prediction) AS published,
       count(*) - count(prediction) AS set_aside,
       avg(prediction) AS mean_prediction
FROM predicted
WHERE newest AND timestamp >= TIMESTAMP '2020-01-22'
GROUP BY ds
