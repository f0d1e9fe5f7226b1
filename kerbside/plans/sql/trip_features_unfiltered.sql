SELECT * EXCLUDE (scope, seconds, per_mile) FROM enriched WHERE scope = 'initial'
