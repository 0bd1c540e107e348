-- with: line_fields
SELECT file_name, line, string_split(line, ',') AS f,
       CASE
           WHEN line = '' OR starts_with(line, 'VendorID,') THEN 'skipped'
           WHEN readable IS NULL THEN 'wrong_width'
           WHEN readable THEN 'good'
           ELSE 'bad_value'
       END AS status
FROM trip_lines
LEFT JOIN (
    SELECT line_id, bool_and(text = '' OR CASE
        WHEN column_no IN (1, 4, 6, 10) THEN is_int
        WHEN column_no IN (2, 3) THEN is_time
        WHEN column_no IN (8, 9) THEN is_bigint
        ELSE column_no = 7 OR is_double
    END) AS readable
    FROM line_fields
    GROUP BY line_id
) USING (line_id)
