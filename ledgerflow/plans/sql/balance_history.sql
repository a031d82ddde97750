-- uses: latest_balance monthly_net_cash_flow month_end_portfolio_value
WITH RECURSIVE starts AS (SELECT owner_id, min(date) AS start FROM bank_transactions GROUP BY 1),
spine AS (
    SELECT owner_id, account_id, last_day(snapshot_date) AS month_last_day, snapshot_value
    FROM latest_balance
    UNION ALL
    SELECT owner_id, account_id, month_last_day - day(month_last_day)::INT, snapshot_value
    FROM spine JOIN starts USING (owner_id) WHERE month_last_day > start
)
SELECT owner_id, account_id, month_last_day,
    date_trunc('month', month_last_day)::DATE AS month_first_day, value::DECIMAL(28, 4) AS value
FROM (
    SELECT owner_id, account_id, month_last_day, (snapshot_value - (
        SELECT coalesce(sum(cash_flow), 0) FROM monthly_net_cash_flow f
        WHERE f.owner_id = s.owner_id AND f.account_id = s.account_id
            AND f.month_last_day > s.month_last_day))::DECIMAL(28, 4) AS value
    FROM spine s
    UNION
    SELECT owner_id, account_id, month_last_day, value
    FROM month_end_portfolio_value JOIN starts USING (owner_id) WHERE month_last_day > start)
