SELECT min(pickup_date) AS earliest_trip, max(pickup_date) AS latest_trip, count(DISTINCT pickup_date) AS unique_days FROM facts
