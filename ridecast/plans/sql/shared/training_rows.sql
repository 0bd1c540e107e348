-- with: features
SELECT * FROM features
WHERE change_borough IS NOT NULL AND passenger_count IS NOT NULL AND NOT isnan(trip_distance)
