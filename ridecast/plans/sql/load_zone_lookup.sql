-- with: zone_file
SELECT * FROM zone_file
