SELECT payment_type, payment_type_desc, count(*) AS records FROM enriched WHERE scope = 'initial' GROUP BY ALL
