WITH split AS (
    SELECT file_name, line_no, line, [
        IF(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM trip_lines
), headers AS (
    SELECT file_name, [lower(name) FOR name IN arg_min(fields, line_no)] AS names,
           ['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
            'pulocationid', 'dolocationid'] AS wanted
    FROM split
    GROUP BY file_name
), picked AS (
    SELECT file_name, [coalesce(fields[list_position(names, name)], '') FOR name IN wanted] AS f
    FROM split JOIN headers USING (file_name)
    WHERE line <> '' AND list_sort([name FOR name IN names IF name IN wanted]) = list_sort(wanted)
)
SELECT file_name,
       try_cast(f[1] AS TIMESTAMP) AS tpep_pickup_datetime,
       try_cast(f[2] AS TIMESTAMP) AS tpep_dropoff_datetime,
       try_cast(f[3] AS INT) AS passenger_count,
       try_cast(f[4] AS DOUBLE) AS trip_distance,
       try_cast(f[5] AS BIGINT) AS pulocationid,
       try_cast(f[6] AS BIGINT) AS dolocationid
FROM picked
WHERE list_bool_and([regexp_full_match(text, '(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                     AND NOT starts_with(text, '0000') FOR text IN f[1:2]])
  AND list_bool_and([regexp_full_match(text, '([+-]?[0-9]+)?') FOR text IN [f[3], f[5], f[6]]])
  AND regexp_full_match(f[4], '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)?')
  AND (f[3] = '' OR passenger_count IS NOT NULL)
