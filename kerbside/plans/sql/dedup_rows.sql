SELECT DISTINCT * FROM metered_trips
