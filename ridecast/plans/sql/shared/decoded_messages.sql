WITH texts AS (
    SELECT row_number() OVER () AS row_no, message_id, timestamp, try(decode(value)) AS text
    FROM request_messages
    WHERE topic = 'duration_requests'
), members AS (
    SELECT row_no, m.key, m.type, m.value::VARCHAR AS literal, m.value ->> '$' AS plain
    FROM texts, json_each(IF(json_valid(text) AND regexp_matches(text, '^\s*\{'), text, '{}')) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY row_no, m.key)
), typed AS (
    SELECT row_no, key, plain,
           IF(type IN ('BIGINT', 'UBIGINT'), try_cast(literal AS INT), NULL) AS whole,
           IF(type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR plain IN ('NaN', 'Infinity', '-Infinity'),
              try_cast(plain AS DOUBLE), NULL) AS number
    FROM members
)
SELECT message_id,
       timestamp,
       max(whole) FILTER (key = 'passenger_count') AS passenger_count,
       max(number) FILTER (key = 'trip_distance') AS trip_distance,
       max(plain) FILTER (key = 'PUBorough') AS puborough,
       max(plain) FILTER (key = 'DOBorough') AS doborough,
       max(whole) FILTER (key = 'change_borough') AS change_borough,
       max(whole) FILTER (key = 'day_of_week') AS day_of_week,
       max(whole) FILTER (key = 'month') AS month,
       max(whole) FILTER (key = 'pickup_time') AS pickup_time,
       max(whole) FILTER (key = 'is_holiday') AS is_holiday
FROM texts LEFT JOIN typed USING (row_no)
GROUP BY row_no, message_id, timestamp
