-- with: training_rows
WITH both_sides AS (
    SELECT *, date_trunc('week', timestamp)::DATE AS week_start
    FROM ride_requests WHERE timestamp IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM training_rows
), binned AS (
    SELECT week_start,
           unnest(['puborough', 'doborough', 'passenger_count', 'trip_distance', 'change_borough',
                   'day_of_week', 'pickup_time', 'month', 'is_holiday']) AS input_name,
           '=' || unnest([puborough, doborough] || [
               passenger_count,
               IF(NOT isnan(trip_distance), floor(least(greatest(trip_distance, 0), 20))::INT, NULL),
               change_borough, day_of_week, pickup_time, month, is_holiday
           ]::VARCHAR[]) AS bin
    FROM both_sides
), trained AS (
    SELECT input_name, bin, count(*) / (SELECT count(*) FROM training_rows) AS q
    FROM binned WHERE week_start IS NULL GROUP BY input_name, bin
), asked AS (
    SELECT week_start, input_name,
           CASE WHEN bin IS NULL THEN 'missing' WHEN q IS NULL THEN 'other' ELSE bin END AS place,
           count(*) AS n
    FROM binned LEFT JOIN trained USING (input_name, bin)
    WHERE week_start IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT week_start, input_name, bin AS place, q FROM trained, (SELECT DISTINCT week_start FROM asked)
), shares AS (
    SELECT week_start, input_name, n, greatest(q, 0.0001) AS q,
           greatest(n / sum(n) OVER (PARTITION BY week_start, input_name), 0.0001) AS p
    FROM asked FULL JOIN expected USING (week_start, input_name, place)
)
SELECT week_start, input_name, sum(n)::BIGINT AS requests, sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY week_start, input_name
