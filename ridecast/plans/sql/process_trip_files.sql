-- with: file_features
SELECT * EXCLUDE (file_name) FROM file_features
