-- with: features AS asked, scored
SELECT dimension, segment, count(*) AS trips,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias
FROM (
    SELECT prediction - duration AS miss,
           unnest(['route', 'all', 'pickup_time', 'day_of_week', 'month', 'is_holiday']) AS dimension,
           unnest([puborough || ' > ' || doborough, 'all']
                  || [pickup_time, day_of_week, month, is_holiday]::VARCHAR[]) AS segment
    FROM scored
)
GROUP BY dimension, segment
