SELECT *, (inflow - outflow)::DECIMAL(24, 2) AS cash_flow,
    (sum(inflow - outflow) OVER (PARTITION BY owner_id, account_id ORDER BY month_last_day))
        ::DECIMAL(24, 2) AS cumulative_cash_flow
FROM (
    SELECT owner_id, account_id, last_day(date) AS month_last_day, count(*) AS transactions,
        coalesce(sum(amount) FILTER (NOT is_expense), 0)::DECIMAL(24, 2) AS inflow,
        coalesce(sum(amount) FILTER (is_expense), 0)::DECIMAL(24, 2) AS outflow
    FROM bank_transactions GROUP BY ALL)
