-- with: features
SELECT * FROM ride_requests
UNION ALL BY NAME
SELECT * FROM features
