-- with: training_rows
WITH numbers AS (
    SELECT input_name, number
    FROM (SELECT COLUMNS('^(passenger_count|trip_distance|change_borough|day_of_week|pickup_time|month|is_holiday)$')::DOUBLE
          FROM training_rows) UNPIVOT (number FOR input_name IN (*))
), sorted AS (
    SELECT input_name, list(number ORDER BY number) AS every,
           list(DISTINCT number ORDER BY number) AS different
    FROM numbers
    GROUP BY input_name
), cuts AS (
    SELECT DISTINCT input_name, unnest(IF(
        len(different) <= 32,
        [(different[i] + different[i + 1]) / 2 FOR i IN range(1, len(different))],
        [every[(k * len(every) + 31) // 32] FOR k IN range(1, 32)]
    )) AS cut_value
    FROM sorted
)
SELECT input_name,
       (row_number() OVER (PARTITION BY input_name ORDER BY cut_value))::INT AS cut_no,
       cut_value,
       count(*) FILTER (number <= cut_value) AS rows_at_most
FROM cuts JOIN numbers USING (input_name)
GROUP BY input_name, cut_value
