-- with: features
SELECT trip_id, passenger_count, trip_distance, duration, puborough, doborough,
       change_borough, day_of_week, pickup_time, month, is_holiday
FROM features
