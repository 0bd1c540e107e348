-- with: typed_trips AS records, timed_trips
SELECT (floor(duration / 5) * 5 + 5)::BIGINT AS cutoff,
       count(*) AS trips,
       (sum(count(*)) OVER rising)::BIGINT AS kept,
       sum(count(*)) OVER rising / sum(count(*)) OVER () AS kept_share,
       sum(sum(seconds)) OVER rising / 60 / sum(count(*)) OVER rising AS kept_mean
FROM timed_trips
WHERE duration IS NOT NULL
GROUP BY cutoff
WINDOW rising AS (ORDER BY cutoff)
