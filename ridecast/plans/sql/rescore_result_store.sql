-- with: requests AS asked, predicted
SELECT request_id, timestamp::DATE AS ds, model_id, prediction
FROM predicted
WHERE scorable
  AND (oldest AND timestamp < TIMESTAMP '2020-03-01' OR newest AND timestamp >= TIMESTAMP '2020-02-15')
QUALIFY model_id = max(model_id) OVER (PARTITION BY request_id)
