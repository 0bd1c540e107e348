-- with: walks
SELECT encoded.*, lenient_prediction, IF(scorable, lenient_prediction, NULL) AS prediction
FROM encoded
JOIN (
    SELECT walks.model_id, inputs, avg(mean_duration) AS lenient_prediction
    FROM walks JOIN tree_nodes USING (tree_id, node_no)
    WHERE input_no IS NULL
    GROUP BY ALL
) ends ON ends.model_id = encoded.model_id AND ends.inputs IS NOT DISTINCT FROM encoded.inputs
