-- with: judged_lines
SELECT file_name,
       try_cast(f[1] AS INT) AS vendorid,
       try_cast(f[2] AS TIMESTAMP) AS tpep_pickup_datetime,
       try_cast(f[3] AS TIMESTAMP) AS tpep_dropoff_datetime,
       try_cast(f[4] AS INT) AS passenger_count,
       try_cast(f[5] AS DOUBLE) AS trip_distance,
       try_cast(f[6] AS INT) AS ratecodeid,
       nullif(f[7], '') AS store_and_fwd_flag,
       try_cast(f[8] AS BIGINT) AS pulocationid,
       try_cast(f[9] AS BIGINT) AS dolocationid,
       try_cast(f[10] AS INT) AS payment_type,
       try_cast(f[11] AS DOUBLE) AS fare_amount,
       try_cast(f[12] AS DOUBLE) AS extra,
       try_cast(f[13] AS DOUBLE) AS mta_tax,
       try_cast(f[14] AS DOUBLE) AS tip_amount,
       try_cast(f[15] AS DOUBLE) AS tolls_amount,
       try_cast(f[16] AS DOUBLE) AS improvement_surcharge,
       try_cast(f[17] AS DOUBLE) AS total_amount
FROM judged_lines
WHERE status = 'good'
