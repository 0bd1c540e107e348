-- with: requests_and_rides AS asked, scored
WITH sorted AS (
    SELECT puborough, count(*) AS n, list(duration - prediction ORDER BY duration - prediction) AS errors
    FROM scored
    WHERE trip_id IS NOT NULL
    GROUP BY ROLLUP (puborough)
), ranges AS (
    SELECT puborough, n, errors[(n + 19) // 20] AS below, errors[(19 * n + 19) // 20] AS above
    FROM sorted
)
SELECT request_id, prediction,
       prediction + coalesce(own.below, overall.below) AS low,
       prediction + coalesce(own.above, overall.above) AS high,
       coalesce(own.n, overall.n) AS support
FROM scored
JOIN ranges overall ON overall.puborough IS NULL
LEFT JOIN ranges own ON own.puborough = scored.puborough AND own.n >= 20
WHERE request_id IS NOT NULL
