-- with: features
WITH names AS (
    SELECT unnest(['duration', 'passenger_count', 'trip_distance', 'change_borough', 'day_of_week',
                   'pickup_time', 'month', 'is_holiday']) AS column_name,
           unnest(range(8)) AS column_no
), numbers AS (
    SELECT duration,
           unnest([duration, passenger_count, trip_distance, change_borough, day_of_week,
                   pickup_time, month, is_holiday]) AS number,
           unnest(range(8)) AS column_no
    FROM features
)
SELECT column_name,
       count(x) AS present,
       count(duration) - count(x) AS missing,
       min(x) AS min_value,
       max(x) AS max_value,
       avg(x) AS mean_value,
       stddev_samp(x) AS std_value,
       IF(isfinite(corr(x, duration)), corr(x, duration), NULL) AS corr_duration
FROM names LEFT JOIN (SELECT *, IF(isfinite(number), number, NULL) AS x FROM numbers) USING (column_no)
GROUP BY column_name
