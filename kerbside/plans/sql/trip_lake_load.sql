SELECT * EXCLUDE (seconds, per_mile) FROM trips
