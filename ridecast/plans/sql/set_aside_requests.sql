-- with: requests AS asked, encoded
SELECT request_id, passenger_count, trip_distance, puborough, doborough, change_borough,
       day_of_week, month, pickup_time, is_holiday, timestamp, status
FROM encoded
WHERE newest AND NOT scorable
