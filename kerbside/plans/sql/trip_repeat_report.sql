SELECT *, count(*) AS copies FROM metered_trips GROUP BY ALL HAVING copies > 1
