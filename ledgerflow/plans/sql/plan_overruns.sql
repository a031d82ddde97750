-- uses: match_plan_payments
WITH overruns AS (
    SELECT plan_id, last_day(date) AS month_last_day, p.owner_id, count(*) AS payments,
        sum(m.paid_amount)::DECIMAL(24, 2) AS paid_amount, maximum_amount,
        (sum(m.paid_amount) - maximum_amount)::DECIMAL(24, 2) AS excess,
        row_number() OVER (PARTITION BY plan_id ORDER BY last_day(date)) AS number
    FROM match_plan_payments m JOIN planned_transactions p ON id = plan_id
    WHERE is_expense
    GROUP BY plan_id, last_day(date), p.owner_id, maximum_amount
    HAVING sum(m.paid_amount) > maximum_amount
)
SELECT * EXCLUDE (number), (
    SELECT count(*) FROM overruns e WHERE e.plan_id = o.plan_id AND e.number <= o.number
        AND date_diff('month', e.month_last_day, o.month_last_day) = o.number - e.number
    )::INT AS streak
FROM overruns o
