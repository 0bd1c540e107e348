-- with: requests AS asked, scored
WITH steps AS (
    SELECT request_id, prediction, came_by, mean_duration - coalesce(came_from, 0) AS minutes,
           count(DISTINCT tree_id) OVER (PARTITION BY request_id) AS trees
    FROM scored JOIN walks USING (model_id, inputs) JOIN tree_nodes USING (tree_id, node_no)
)
SELECT request_id,
       sum(IF(came_by IS NULL, minutes, 0) / trees) AS base,
       sum(IF(came_by = 0, minutes, 0) / trees) AS by_puborough,
       sum(IF(came_by = 1, minutes, 0) / trees) AS by_doborough,
       sum(IF(came_by = 2, minutes, 0) / trees) AS by_passenger_count,
       sum(IF(came_by = 3, minutes, 0) / trees) AS by_trip_distance,
       sum(IF(came_by = 4, minutes, 0) / trees) AS by_change_borough,
       sum(IF(came_by = 5, minutes, 0) / trees) AS by_day_of_week,
       sum(IF(came_by = 6, minutes, 0) / trees) AS by_pickup_time,
       sum(IF(came_by = 7, minutes, 0) / trees) AS by_month,
       sum(IF(came_by = 8, minutes, 0) / trees) AS by_is_holiday,
       prediction
FROM steps
GROUP BY request_id, prediction
