-- uses: categorize_transactions
SELECT owner_id, last_day(date) AS month_last_day, is_expense, count(*) AS transactions,
    sum(amount)::DECIMAL(24, 2) AS amount, count(*) FILTER (times IS NULL) AS dropped,
    coalesce(sum(amount) FILTER (times IS NULL), 0)::DECIMAL(24, 2) AS dropped_amount,
    count(*) FILTER (times > 1) AS multiplied,
    coalesce(sum(amount * (times - 1)), 0)::DECIMAL(24, 2) AS excess_amount
FROM bank_transactions
LEFT JOIN (SELECT transaction_id AS id, count(*) AS times FROM categorize_transactions GROUP BY 1)
    USING (id)
WHERE NOT user_ignore_transaction
GROUP BY ALL
