-- with: form_numbers
SELECT post_id,
       p.endpoint,
       (max(number) FILTER (input_name = 'passenger_count'))::INT AS passenger_count,
       max(number) FILTER (input_name = 'trip_distance') AS trip_distance,
       puborough,
       doborough,
       (max(number) FILTER (input_name = 'change_borough'))::INT AS change_borough,
       (max(number) FILTER (input_name = 'day_of_week'))::INT AS day_of_week,
       (max(number) FILTER (input_name = 'month'))::INT AS month,
       (max(number) FILTER (input_name = 'pickup_time'))::INT AS pickup_time,
       (max(number) FILTER (input_name = 'is_holiday'))::INT AS is_holiday,
       received_at AS timestamp
FROM form_posts p JOIN form_numbers USING (post_id)
GROUP BY post_id, p.endpoint, puborough, doborough, received_at
