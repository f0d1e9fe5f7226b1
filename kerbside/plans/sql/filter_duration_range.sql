SELECT * EXCLUDE (scope, seconds, per_mile) FROM timed WHERE scope = 'initial' AND seconds / 60 > 0 AND seconds / 60 < 300
