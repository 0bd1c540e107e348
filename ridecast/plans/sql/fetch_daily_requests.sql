SELECT * FROM ride_requests WHERE timestamp::DATE = DATE '2020-03-05'
