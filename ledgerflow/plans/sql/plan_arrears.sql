-- uses: planned_payment_history match_plan_payments
WITH overdue AS (
    SELECT h.*, make_date(year(due_month_last_day), month(due_month_last_day),
        greatest(1, least(due_day, day(due_month_last_day)))) AS due_date
    FROM planned_payment_history h JOIN planned_transactions ON id = plan_id
    WHERE status = 'En attente' AND due_date < DATE '2025-06-20'
)
SELECT plan_id, owner_id, is_expense, payee, count(*) AS overdue_count,
    min(due_date) AS oldest_due_date, (DATE '2025-06-20' - min(due_date))::INT AS days_overdue,
    (arg_max(total_due_amount, due_date) - coalesce(any_value(paid), 0))::DECIMAL(24, 2) AS arrears
FROM overdue
LEFT JOIN (SELECT plan_id, sum(paid_amount) AS paid FROM match_plan_payments GROUP BY 1)
    USING (plan_id)
GROUP BY ALL
