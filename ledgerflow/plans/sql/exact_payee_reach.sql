-- What approx_payee_reach estimates.
SELECT clean_payee, coalesce(year(date), 0)::INT AS year, count(*) AS transactions,
    sum(amount)::DECIMAL(24, 2) AS amount, count(DISTINCT owner_id) AS households
FROM bank_transactions WHERE is_expense AND NOT user_ignore_transaction AND clean_payee IS NOT NULL
GROUP BY clean_payee, ROLLUP (year(date))
