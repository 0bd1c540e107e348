-- with: features
WITH by_hour AS (
    SELECT puborough, doborough, pickup_time, count(*) AS n, median(duration) AS minutes
    FROM features GROUP BY ALL HAVING n >= 5
), by_route AS (
    SELECT puborough, doborough, count(*) AS n, median(duration) AS minutes
    FROM features GROUP BY ALL HAVING n >= 5
)
SELECT request_id,
       CASE WHEN h.n IS NOT NULL THEN 'route_hour' WHEN r.n IS NOT NULL THEN 'route' ELSE 'all' END
           AS level,
       coalesce(h.n, r.n, (SELECT count(*) FROM features)) AS support,
       coalesce(h.minutes, r.minutes, (SELECT median(duration) FROM features)) AS estimate
FROM ride_requests
LEFT JOIN by_hour h USING (puborough, doborough, pickup_time)
LEFT JOIN by_route r USING (puborough, doborough)
