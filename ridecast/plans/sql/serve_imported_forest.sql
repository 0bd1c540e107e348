WITH RECURSIVE asked AS (
    SELECT request_id,
           MAP {
               'puborough': list_position(pu_labels, puborough) - 1,
               'doborough': list_position(do_labels, doborough) - 1,
               'passenger_count': passenger_count, 'trip_distance': trip_distance,
               'change_borough': change_borough, 'day_of_week': day_of_week,
               'pickup_time': pickup_time, 'month': month, 'is_holiday': is_holiday
           } AS named,
           input_order
    FROM ride_requests, imported_model
    WHERE NOT isnan(trip_distance)
), walks AS (
    SELECT request_id, [named[name] FOR name IN input_order] AS inputs, 0 AS depth,
           tree_no, mean_duration, split
    FROM asked, imported_nodes
    WHERE node_no = 0 AND list_count(map_values(named)) = 9
    UNION ALL
    SELECT request_id, inputs, depth + 1, child.tree_no, child.mean_duration, child.split
    FROM walks JOIN imported_nodes AS child
      ON child.tree_no = walks.tree_no AND child.node_no = IF(
          list_contains(walks.split.left_labels, inputs[walks.split.input_no + 1])
              OR inputs[walks.split.input_no + 1] <= walks.split.threshold,
          walks.split.left_no, walks.split.right_no)
)
SELECT request_id, avg(leaf) AS prediction
FROM (SELECT request_id, arg_max(mean_duration, depth) AS leaf FROM walks GROUP BY request_id, tree_no)
GROUP BY request_id
