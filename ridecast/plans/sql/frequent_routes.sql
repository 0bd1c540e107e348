-- with: features
SELECT pulocationid, dolocationid, puborough, doborough, count(*) AS estimated_trips
FROM features
GROUP BY ALL
HAVING count(*) * 1000 >= (SELECT count(*) FROM features)
