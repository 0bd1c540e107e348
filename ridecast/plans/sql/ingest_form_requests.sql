-- with: converted_posts
SELECT * EXCLUDE (endpoint) FROM converted_posts WHERE endpoint = '/predict'
