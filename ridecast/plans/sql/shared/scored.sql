-- with: predicted
SELECT * FROM predicted WHERE newest AND scorable
