-- uses: plan_occurrences match_plan_payments
SELECT o.plan_id, due_month_last_day, o.owner_id, is_expense, payee, due_amount, total_due_amount,
    paid_amount, total_paid_amount, last_day(date) AS paid_month_last_day,
    CASE WHEN date IS NULL THEN 'En attente' WHEN last_day(date) = due_month_last_day THEN 'Payé'
        ELSE 'Payé en ' || strftime(date, '%m/%Y') END AS status
FROM plan_occurrences o
JOIN planned_transactions p ON p.id = o.plan_id
LEFT JOIN match_plan_payments m ON m.plan_id = o.plan_id AND total_paid_amount >= total_due_amount
QUALIFY row_number() OVER (
    PARTITION BY o.plan_id, due_month_last_day ORDER BY date, transaction_id) = 1
