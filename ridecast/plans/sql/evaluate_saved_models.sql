-- with: features AS asked, predicted
SELECT model_id,
       count(prediction) AS scored,
       count(trip_id) - count(prediction) AS skipped,
       sqrt(avg((prediction - duration) ** 2)) AS rmse,
       avg(abs(prediction - duration)) AS mae,
       avg(prediction - duration) AS bias,
       1 - avg((prediction - duration) ** 2) / nullif(var_pop(duration) FILTER (scorable), 0) AS r2
FROM saved_models LEFT JOIN predicted USING (model_id)
GROUP BY model_id
