-- with: typed_trips AS records, timed_trips
SELECT source_file,
       CASE
           WHEN duration IS NULL THEN 'no_duration'
           WHEN duration >= 120 THEN 'too_long'
           WHEN pu.locationid IS NULL THEN 'no_pickup_zone'
           WHEN dr.locationid IS NULL THEN 'no_dropoff_zone'
           WHEN pu.borough IS NULL OR dr.borough IS NULL OR passenger_count IS NULL
               OR trip_distance IS NULL OR isnan(trip_distance) THEN 'incomplete'
           WHEN duration <= 0 THEN 'not_positive'
           ELSE 'clean'
       END AS outcome,
       count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share
FROM timed_trips
LEFT JOIN zones pu ON pu.locationid = pulocationid
LEFT JOIN zones dr ON dr.locationid = dolocationid
GROUP BY source_file, outcome
