-- with: tree_nodes, encoded
SELECT DISTINCT model_id, inputs, tree_id, 0 AS node_no, NULL::INT AS came_by, NULL::DOUBLE AS came_from
FROM encoded JOIN (SELECT model_id, tree_id FROM model_trees) USING (model_id)
UNION ALL
SELECT walks.model_id, inputs, tree_id,
       IF(list_contains(left_labels, inputs[input_no + 1]) OR inputs[input_no + 1] <= threshold,
          left_no, right_no),
       input_no,
       mean_duration
FROM walks JOIN tree_nodes USING (tree_id, node_no)
WHERE input_no IS NOT NULL
