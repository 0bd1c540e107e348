-- with: features
WITH days AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips,
           avg(duration) AS mean_duration, max(is_holiday) AS is_holiday
    FROM features
    GROUP BY pickup_date
)
SELECT d.pickup_date, d.trips, d.mean_duration, d.is_holiday,
       median(peer.trips) AS usual_trips,
       d.is_holiday = 0 AND count(peer.trips) >= 3 AND d.trips >= 1.5 * median(peer.trips) AS candidate
FROM days d
LEFT JOIN days peer ON peer.is_holiday = 0 AND abs(peer.pickup_date - d.pickup_date) IN (7, 14, 21, 28)
GROUP BY d.pickup_date, d.trips, d.mean_duration, d.is_holiday
