-- uses: latest_balance signed_transactions
SELECT b.owner_id, b.account_id, snapshot_date, snapshot_value, count(flow) AS later_transactions,
    (snapshot_value + coalesce(sum(flow), 0))::DECIMAL(24, 2) AS balance
FROM latest_balance b LEFT JOIN signed_transactions t ON t.owner_id = b.owner_id
    AND t.account_id = b.account_id AND date > snapshot_date AND date <= DATE '2025-06-20'
GROUP BY b.owner_id, b.account_id, snapshot_date, snapshot_value
