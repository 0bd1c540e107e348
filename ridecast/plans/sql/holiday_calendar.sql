-- with: holidays
SELECT holiday_date, 1 AS is_holiday, count(trip_id) AS pickups
FROM holidays LEFT JOIN trips ON tpep_pickup_datetime::DATE = holiday_date
GROUP BY holiday_date
