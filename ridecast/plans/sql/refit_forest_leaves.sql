-- with: features AS asked, walks
SELECT tree_id, node_no,
       count(duration) AS trips,
       mean_duration AS old_duration,
       IF(count(duration) >= 5, avg(duration), mean_duration) AS new_duration
FROM tree_nodes
LEFT JOIN (
    SELECT tree_id, node_no, duration FROM walks JOIN encoded USING (model_id, inputs) WHERE scorable
) USING (tree_id, node_no)
WHERE input_no IS NULL AND model_id = (SELECT max(model_id) FROM saved_models)
GROUP BY tree_id, node_no, mean_duration
