-- with: new_messages AS asked, scored
SELECT message_id, timestamp, passenger_count, trip_distance, puborough, doborough, change_borough,
       day_of_week, month, pickup_time, is_holiday, prediction, model_id
FROM scored
