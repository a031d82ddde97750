-- uses: signed_transactions
WITH periods AS (
    SELECT owner_id, account_id, date, lag(date) OVER account AS previous_date,
        value - lag(value) OVER account AS change
    FROM balances WINDOW account AS (PARTITION BY owner_id, account_id ORDER BY date)
)
SELECT p.owner_id, p.account_id, p.date, previous_date, count(flow) AS transactions,
    coalesce(sum(flow), 0)::DECIMAL(24, 2) AS net_flow,
    (change - net_flow)::DECIMAL(24, 2) AS difference
FROM periods p LEFT JOIN signed_transactions t ON t.owner_id = p.owner_id
    AND t.account_id = p.account_id AND t.date > previous_date AND t.date <= p.date
WHERE previous_date IS NOT NULL
GROUP BY p.owner_id, p.account_id, p.date, previous_date, change
