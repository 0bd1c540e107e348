SELECT *, seconds / 60 AS duration
FROM (
    SELECT *, date_diff('second', date_trunc('second', tpep_pickup_datetime),
                        date_trunc('second', tpep_dropoff_datetime)) AS seconds
    FROM records
)
