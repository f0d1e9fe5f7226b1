WITH days AS (SELECT pickup_date, coalesce(sum(total_amount), 0) AS revenue FROM facts GROUP BY ALL)
SELECT pickup_date, revenue AS total_revenue,
       (SELECT round(sum(e.revenue) * 100 / 7)::BIGINT * 0.01 FROM days e
        WHERE e.pickup_date BETWEEN d.pickup_date - 6 AND d.pickup_date) AS revenue_7d_avg,
       (SELECT sum(e.revenue) FROM days e
        WHERE e.pickup_date BETWEEN date_trunc('month', d.pickup_date) AND d.pickup_date) AS month_to_date,
       revenue - coalesce((SELECT e.revenue FROM days e WHERE e.pickup_date = d.pickup_date - 7), 0) AS change_vs_week_before
FROM days d
