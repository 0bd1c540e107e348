-- with: holidays
SELECT trip_id, passenger_count, trip_distance,
       pu.borough AS puborough,
       dr.borough AS doborough,
       (pu.borough <> dr.borough)::INT AS change_borough,
       (dayofweek(tpep_pickup_datetime) + 1)::INT AS day_of_week,
       hour(tpep_pickup_datetime)::INT AS pickup_time,
       month(tpep_pickup_datetime)::INT AS month,
       (tpep_pickup_datetime::DATE IN (SELECT holiday_date FROM holidays))::INT AS is_holiday
FROM trips
JOIN zones pu ON pu.locationid = pulocationid
JOIN zones dr ON dr.locationid = dolocationid
WHERE tpep_pickup_datetime IS NOT NULL
