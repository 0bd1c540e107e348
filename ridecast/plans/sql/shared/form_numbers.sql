SELECT post_id, endpoint, input_name, text,
       CASE
           WHEN input_name <> 'trip_distance' THEN
               IF(regexp_full_match(bare, '[+-]?[0-9]+'), try_cast(bare AS INT), NULL)
           WHEN regexp_full_match(bare, '[+-]?[nN][aA][nN]') THEN 'nan'::DOUBLE
           WHEN regexp_full_match(bare, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)') THEN
               try_cast(regexp_replace(bare, '^\+', '') AS DOUBLE)
       END AS number
FROM (
    SELECT *, regexp_replace(text, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS bare
    FROM form_posts UNPIVOT INCLUDE NULLS (text FOR input_name IN (
        passenger_count, trip_distance, change_borough, day_of_week, month, pickup_time, is_holiday
    ))
)
