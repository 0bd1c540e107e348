-- with: features AS asked, scored
SELECT puborough,
       (row_number() OVER (
           PARTITION BY puborough ORDER BY round(abs(prediction - duration), 6) DESC, trip_id
       ))::INT AS place,
       trip_id, doborough, trip_distance, duration, prediction,
       abs(prediction - duration) AS abs_error
FROM scored
QUALIFY place <= 20
