-- with: rides_at_pickup AS asked, predicted
SELECT trip_id, puborough, doborough, change_borough, day_of_week, pickup_time, month, is_holiday,
       prediction
FROM predicted
WHERE newest
