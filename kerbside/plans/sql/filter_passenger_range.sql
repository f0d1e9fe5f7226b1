FROM metered_trips WHERE passenger_count > 0 AND passenger_count <= 6
