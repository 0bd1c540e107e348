-- with: requests AS asked, predicted
SELECT request_id, timestamp::DATE AS ds, stored_at, (stored_at::DATE - ds)::INT AS days_late,
       prediction, count(prediction) OVER (PARTITION BY ds) AS date_results
FROM predicted JOIN request_arrivals USING (request_id)
WHERE newest AND timestamp >= TIMESTAMP '2020-01-22'
QUALIFY stored_at >= ds + INTERVAL 1 DAY
