SELECT request_id, fault.input_name, fault.problem,
       fault.problem IN ('missing', 'unknown_label') AS blocks_scoring
FROM ride_requests,
     (SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1),
     LATERAL (
         SELECT input_name, IF(missing, 'missing', problem) AS problem
         FROM (VALUES
             ('puborough', puborough IS NULL, IF(puborough IN pu_labels, NULL, 'unknown_label')),
             ('doborough', doborough IS NULL, IF(doborough IN do_labels, NULL, 'unknown_label')),
             ('passenger_count', passenger_count IS NULL,
              IF(passenger_count >= 0, NULL, 'out_of_range')),
             ('trip_distance', trip_distance IS NULL OR isnan(trip_distance),
              IF(trip_distance >= 0 AND isfinite(trip_distance), NULL, 'out_of_range')),
             ('change_borough', change_borough IS NULL, CASE
                 WHEN change_borough NOT IN (0, 1) THEN 'out_of_range'
                 WHEN (change_borough = 1) = (puborough = doborough) THEN 'contradiction'
              END),
             ('day_of_week', day_of_week IS NULL,
              IF(day_of_week BETWEEN 1 AND 7, NULL, 'out_of_range')),
             ('pickup_time', pickup_time IS NULL,
              IF(pickup_time BETWEEN 0 AND 23, NULL, 'out_of_range')),
             ('month', month IS NULL, IF(month BETWEEN 1 AND 12, NULL, 'out_of_range')),
             ('is_holiday', is_holiday IS NULL, IF(is_holiday IN (0, 1), NULL, 'out_of_range'))
         ) checks (input_name, missing, problem)
     ) fault
WHERE fault.problem IS NOT NULL
