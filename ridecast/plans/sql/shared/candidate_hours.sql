SELECT * REPLACE (hour::INT AS pickup_time), pickup_time AS asked_hour
FROM (
    SELECT *, unnest(range(greatest(pickup_time - 2, 0), least(pickup_time + 2, 23) + 1)) AS hour
    FROM ride_requests
    WHERE pickup_time BETWEEN 0 AND 23
)
