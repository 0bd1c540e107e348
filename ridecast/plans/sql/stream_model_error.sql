-- with: features AS asked, scored
SELECT tpep_dropoff_datetime::DATE - days::INT AS window_start,
       count(*) AS trips,
       avg(abs(prediction - duration)) AS mae,
       sqrt(avg((prediction - duration) ** 2)) AS rmse
FROM (SELECT *, unnest(range(7)) AS days FROM scored)
GROUP BY window_start
