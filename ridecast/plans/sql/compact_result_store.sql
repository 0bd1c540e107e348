-- with: decoded_messages AS asked, scored
SELECT timestamp::DATE AS ds, message_id, timestamp, passenger_count, trip_distance, puborough,
       doborough, change_borough, day_of_week, month, pickup_time, is_holiday, prediction
FROM scored
