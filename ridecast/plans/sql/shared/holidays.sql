WITH years AS (
    SELECT unnest(range(min(year(tpep_pickup_datetime)), max(year(tpep_pickup_datetime)) + 2)) AS y
    FROM trips
), fixed AS (
    SELECT unnest([
        make_date(y, 1, 1), IF(y >= 2021, make_date(y, 6, 19), NULL), make_date(y, 7, 4),
        make_date(y, 11, 11), make_date(y, 12, 25)
    ]) AS day
    FROM years
), earliest AS (
    SELECT unnest([
        IF(y >= 1986, make_date(y, 1, 15), NULL), make_date(y, 2, 15), make_date(y, 5, 25),
        make_date(y, 9, 1), make_date(y, 10, 8), make_date(y, 11, 22)
    ]) AS day, unnest([1, 1, 1, 1, 1, 4]) AS weekday
    FROM years
), observed AS (
    SELECT day + CASE isodow(day) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS holiday_date FROM fixed
    UNION
    SELECT day + ((weekday - isodow(day) + 7) % 7)::INT FROM earliest
    UNION
    SELECT unnest([make_date(y, 12, 24), make_date(y, 12, 31)]) FROM years
)
SELECT holiday_date FROM observed
WHERE year(holiday_date) BETWEEN (SELECT min(y) FROM years) AND (SELECT max(y) - 1 FROM years)
