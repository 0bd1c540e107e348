-- with: timed_trips
SELECT t.*,
       pu.borough AS puborough,
       dr.borough AS doborough,
       (pu.borough <> dr.borough)::INT AS change_borough,
       (dayofweek(tpep_pickup_datetime) + 1)::INT AS day_of_week,
       hour(tpep_pickup_datetime)::INT AS pickup_time,
       month(tpep_pickup_datetime)::INT AS month,
       (year(tpep_pickup_datetime) = 2018 AND strftime(tpep_pickup_datetime, '%m-%d') IN (
           '01-01', '01-15', '02-19', '05-28', '07-04', '09-03',
           '10-08', '11-12', '11-22', '12-24', '12-25', '12-31'
       ))::INT AS is_holiday
FROM timed_trips t
JOIN lookup pu ON pu.locationid = t.pulocationid
JOIN lookup dr ON dr.locationid = t.dolocationid
WHERE duration < 120
