-- with: converted_posts AS asked, predicted
SELECT post_id, IF(endpoint = '/predict', 'store', 'topic') AS destination, timestamp,
       passenger_count, trip_distance, puborough, doborough, change_borough,
       day_of_week, month, pickup_time, is_holiday,
       IF(endpoint = '/predict', NULL, prediction) AS prediction
FROM predicted
WHERE newest AND endpoint IN ('/predict', '/predict_streaming')
