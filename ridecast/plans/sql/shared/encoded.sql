SELECT *,
       list_count(inputs) = 9 AND NOT isnan(trip_distance) AS scorable,
       CASE
           WHEN given = 0 THEN 'unreadable'
           WHEN given < 9 OR isnan(trip_distance) THEN 'incomplete'
           WHEN list_count(inputs) < 9 THEN 'unknown_borough'
           ELSE 'scored'
       END AS status
FROM (
    SELECT asked.*, model_id,
           model_id = (SELECT min(model_id) FROM saved_models) AS oldest,
           model_id = (SELECT max(model_id) FROM saved_models) AS newest,
           [list_position(pu_labels, puborough) - 1, list_position(do_labels, doborough) - 1,
            passenger_count, trip_distance, change_borough, day_of_week, pickup_time, month,
            is_holiday]::DOUBLE[] AS inputs,
           list_count(inputs[3:]) + list_count([puborough, doborough]) AS given
    FROM asked, saved_models
)
