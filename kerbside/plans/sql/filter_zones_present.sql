FROM metered_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
