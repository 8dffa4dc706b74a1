-- Each summary row's refunds up to every age from 0 to 12 weeks.
triangle AS (
    SELECT s.store, s.week, s.currency, age_weeks::INT AS age_weeks, s.gross_sales,
        coalesce(sum(p.amount), 0) AS cumulative_refunds
    FROM (SELECT *, unnest(range(13)) AS age_weeks FROM summary) s
    LEFT JOIN (SELECT * FROM reported JOIN payments USING (doc)) p
        ON p.store = s.store AND p.week = s.week AND p.currency IS NOT DISTINCT FROM s.currency
        AND p.refund_week - p.week <= 7 * age_weeks
    GROUP BY ALL
)
