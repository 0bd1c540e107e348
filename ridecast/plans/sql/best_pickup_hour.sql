-- with: candidate_hours AS asked, scored
SELECT request_id, asked_hour AS pickup_time, as_asked AS prediction,
       hour::INT AS best_hour, minutes AS best_prediction
FROM (
    SELECT request_id, asked_hour, hour, prediction AS minutes,
           min(prediction) OVER (PARTITION BY request_id) AS shortest,
           max(IF(hour = asked_hour, prediction, NULL)) OVER (PARTITION BY request_id) AS as_asked
    FROM scored
)
WHERE minutes - shortest <= 0.000001
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(hour - asked_hour), hour) = 1
