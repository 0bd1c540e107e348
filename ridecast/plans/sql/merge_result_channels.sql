-- with: both_channels AS asked, scored
SELECT channel, source_id, timestamp::DATE AS ds, passenger_count, trip_distance, puborough,
       doborough, change_borough, day_of_week, month, pickup_time, is_holiday, timestamp, prediction
FROM scored
