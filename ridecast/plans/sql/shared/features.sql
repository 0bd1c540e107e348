-- with: typed_trips AS records, zones_in_use AS lookup, ride_features
SELECT * FROM ride_features
