SELECT line_id, file_name, column_no, text,
       regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INT) IS NOT NULL AS is_int,
       regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL AS is_bigint,
       regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_double,
       regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
           AND NOT starts_with(text, '0000')
           AND try_cast(text AS TIMESTAMP) IS NOT NULL AS is_time
FROM (
    SELECT line_id, file_name, unnest(range(1, 18))::INT AS column_no,
           unnest(string_split(line, ',')) AS text
    FROM trip_lines
    WHERE len(string_split(line, ',')) = 17 AND NOT starts_with(line, 'VendorID,')
)
