SELECT model_id, tree_id, unnest(nodes, max_depth := 2) FROM model_trees
