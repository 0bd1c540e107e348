-- with: borough_indexes
SELECT * FROM borough_indexes
