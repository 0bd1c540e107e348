-- with: features, zone_file
WITH merged AS (
    SELECT * FROM zone_file
    UNION ALL
    SELECT * FROM zones ANTI JOIN zone_file USING (locationid)
)
SELECT t.trip_id,
       IF(f.trip_id IS NULL, 'insert', 'update') AS action,
       pu.borough AS puborough,
       dr.borough AS doborough,
       (pu.borough <> dr.borough)::INT AS change_borough
FROM timed_trips t
JOIN merged pu ON pu.locationid = t.pulocationid
JOIN merged dr ON dr.locationid = t.dolocationid
LEFT JOIN features f ON f.trip_id = t.trip_id
WHERE t.duration < 120
  AND (f.trip_id IS NULL
       OR f.puborough IS DISTINCT FROM pu.borough
       OR f.doborough IS DISTINCT FROM dr.borough)
