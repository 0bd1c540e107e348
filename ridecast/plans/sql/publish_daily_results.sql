-- with: requests AS asked, scored
SELECT timestamp::DATE AS ds, request_id, passenger_count, trip_distance, puborough, doborough,
       change_borough, day_of_week, month, pickup_time, is_holiday, timestamp, prediction
FROM scored
WHERE timestamp::DATE BETWEEN DATE '2020-03-04' AND DATE '2020-03-06'
