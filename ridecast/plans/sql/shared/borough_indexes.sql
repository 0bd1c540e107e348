-- with: training_rows
SELECT input_name, label,
       (row_number() OVER (PARTITION BY input_name ORDER BY count(*) DESC, label) - 1)::INT
           AS label_index,
       count(*) AS trips
FROM (
    SELECT 'puborough' AS input_name, puborough AS label FROM training_rows
    UNION ALL
    SELECT 'doborough', doborough FROM training_rows
)
GROUP BY input_name, label
