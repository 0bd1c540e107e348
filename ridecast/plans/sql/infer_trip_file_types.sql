-- with: line_fields
SELECT file_name, column_no,
       ['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
        'trip_distance', 'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid',
        'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
        'improvement_surcharge', 'total_amount'][column_no] AS column_name,
       CASE
           WHEN bool_and(is_int) FILTER (text <> '') THEN 'int'
           WHEN bool_and(is_bigint) FILTER (text <> '') THEN 'bigint'
           WHEN bool_and(is_double) FILTER (text <> '') THEN 'double'
           WHEN bool_and(is_time) FILTER (text <> '') THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type,
       count(*) FILTER (text = '') AS empty_fields
FROM line_fields
GROUP BY file_name, column_no
