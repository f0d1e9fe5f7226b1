SELECT * EXCLUDE (scope, seconds, per_mile) FROM all_trips WHERE scope = 'delivered'
