-- with: requests AS asked, predicted
SELECT stage, model_id, is_newest = (stage >= 3) AS served,
       (SELECT count(*) FROM tree_nodes WHERE tree_nodes.model_id = models.model_id) AS nodes,
       count(prediction) AS scored, avg(prediction) AS mean_prediction
FROM (
    SELECT unnest([1, 2, 3]) AS stage, min(model_id) AS model_id, false AS is_newest FROM saved_models
    UNION ALL
    SELECT unnest([3, 4]), max(model_id), true FROM saved_models
) models
LEFT JOIN predicted USING (model_id)
GROUP BY stage, model_id, is_newest
