FROM metered_trips WHERE fare_amount > 0
