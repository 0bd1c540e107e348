-- with: features AS asked, predicted
SELECT puborough, doborough,
       count(*) FILTER (later IS NULL) AS only_old,
       count(*) FILTER (earlier IS NULL) AS only_new,
       count(earlier + later) AS paired,
       avg(abs(earlier - duration)) FILTER (later IS NOT NULL) AS old_mae,
       avg(abs(later - duration)) FILTER (earlier IS NOT NULL) AS new_mae,
       avg(abs(later - earlier)) AS mean_shift,
       count(*) FILTER (abs(earlier - duration) - abs(later - duration) > 0.000001) AS new_wins
FROM (
    SELECT trip_id, puborough, doborough, duration,
           max(prediction) FILTER (oldest) AS earlier, max(prediction) FILTER (newest) AS later
    FROM predicted
    WHERE scorable AND (oldest OR newest)
    GROUP BY ALL
)
GROUP BY puborough, doborough
