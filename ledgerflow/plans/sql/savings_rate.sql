-- uses: monthly_spending_report
SELECT r.owner_id, month_last_day,
    (sum(amount) FILTER (NOT is_expense))::DECIMAL(24, 2) AS credit_value,
    (sum(amount) FILTER (is_expense))::DECIMAL(24, 2) AS expense_value,
    (credit_value - expense_value)::DECIMAL(24, 2) AS saving_value,
    saving_value / nullif(credit_value, 0) AS saving_rate
FROM monthly_spending_report r
JOIN accounts a ON a.id = account_id
JOIN lookups t ON t.kind = 'account_type' AND t.id = account_type_id AND t.is_checking_account
JOIN lookups c ON c.kind = 'category' AND c.id = parent_category_id
WHERE lower(strip_accents(c.name)) NOT IN ('virements internes', 'epargne')
GROUP BY r.owner_id, month_last_day
