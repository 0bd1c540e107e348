SELECT * FROM ride_requests
