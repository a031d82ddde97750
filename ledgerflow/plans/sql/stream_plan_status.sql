-- uses: plan_occurrences match_plan_payments
WITH paid AS (
    SELECT id AS plan_id, count(transaction_id) AS payments,
        coalesce(sum(paid_amount), 0)::DECIMAL(24, 2) AS total_paid_amount,
        max(date) AS last_paid_date
    FROM planned_transactions LEFT JOIN match_plan_payments ON plan_id = id GROUP BY id
)
SELECT plan_id, owner_id, payments, total_paid_amount, last_paid_date, count(*) AS occurrences,
    count(*) FILTER (payments > 0 AND total_due_amount <= total_paid_amount) AS settled,
    min(due_month_last_day) FILTER (payments = 0 OR total_due_amount > total_paid_amount)
        AS next_due_month
FROM plan_occurrences JOIN paid USING (plan_id) GROUP BY ALL
