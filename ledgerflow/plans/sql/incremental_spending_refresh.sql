-- uses: categorize_transactions
SELECT owner_id, account_id, last_day(date) AS month_last_day,
    date_trunc('month', date)::DATE AS month_first_day, is_expense, category_id,
    parent_category_id, payment_method_id, sum(amount)::DECIMAL(24, 2) AS amount,
    (sum(amount) FILTER (epoch(imported_at) < epoch(TIMESTAMP '2025-05-01')))::DECIMAL(24, 2)
        AS previous_amount
FROM categorize_transactions
JOIN (SELECT id AS transaction_id, imported_at FROM bank_transactions) USING (transaction_id)
GROUP BY ALL
