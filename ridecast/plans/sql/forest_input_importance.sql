-- with: tree_nodes
WITH RECURSIVE levels AS (
    SELECT tree_id, 0 AS node_no, 0 AS depth FROM model_trees
    UNION ALL
    SELECT tree_id, unnest([left_no, right_no]), depth + 1
    FROM levels JOIN tree_nodes USING (tree_id, node_no)
    WHERE input_no IS NOT NULL
), weighted AS (
    SELECT model_id, input_no, depth,
           gain * row_count / sum(gain * row_count) OVER (PARTITION BY tree_id)
               / count(DISTINCT tree_id) OVER (PARTITION BY model_id) AS weight
    FROM tree_nodes JOIN levels USING (tree_id, node_no)
    WHERE input_no IS NOT NULL
)
SELECT model_id, input_name, count(weight) AS splits, coalesce(sum(weight), 0) AS importance,
       avg(depth) AS mean_depth
FROM (SELECT model_id, unnest(input_order) AS input_name, unnest(range(9)) AS input_no FROM saved_models)
LEFT JOIN weighted USING (model_id, input_no)
GROUP BY model_id, input_name
