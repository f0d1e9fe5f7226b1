SELECT total_amount, trip_distance, revenue_per_mile FROM enriched WHERE scope = 'initial'
