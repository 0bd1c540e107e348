-- with: form_numbers
SELECT endpoint, input_name,
       sum(times)::BIGINT AS posts,
       sum(IF(text IS NULL, times, 0))::BIGINT AS absent,
       sum(IF(fails, times, 0))::BIGINT AS unreadable,
       first(text ORDER BY times DESC, text) FILTER (fails) AS top_text,
       max(IF(fails, times, 0)) AS top_count
FROM (
    SELECT endpoint, input_name, text, text IS NOT NULL AND number IS NULL AS fails, count(*) AS times
    FROM form_numbers
    WHERE endpoint IN ('/predict', '/predict_streaming')
    GROUP BY ALL
)
GROUP BY endpoint, input_name
