-- with: file_features
SELECT * FROM file_features
