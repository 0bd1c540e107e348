-- with: headed_records AS records, zone_file AS lookup, ride_features
SELECT file_name, passenger_count, trip_distance, duration, puborough, doborough,
       change_borough, day_of_week, pickup_time, month, is_holiday
FROM ride_features
