SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration_minutes FROM enriched WHERE scope = 'initial'
