FROM metered_trips WHERE trip_distance > 0
