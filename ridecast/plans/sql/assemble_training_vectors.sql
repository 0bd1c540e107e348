-- with: borough_indexes
SELECT trip_id, duration,
       [pu.label_index, dr.label_index, passenger_count, trip_distance, change_borough,
        day_of_week, pickup_time, month, is_holiday]::DOUBLE[] AS feature_vec
FROM training_rows
JOIN borough_indexes pu ON pu.input_name = 'puborough' AND pu.label = puborough
JOIN borough_indexes dr ON dr.input_name = 'doborough' AND dr.label = doborough
