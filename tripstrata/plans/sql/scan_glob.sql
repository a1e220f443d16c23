SELECT * FROM trips_revised
