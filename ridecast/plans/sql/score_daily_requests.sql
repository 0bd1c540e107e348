-- with: requests AS asked, scored
SELECT request_id, passenger_count, trip_distance, puborough, doborough, change_borough,
       day_of_week, month, pickup_time, is_holiday, timestamp, prediction
FROM scored
WHERE timestamp::DATE = DATE '2020-03-05'
