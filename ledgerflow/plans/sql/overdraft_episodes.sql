-- uses: latest_balance signed_transactions
WITH flows AS (
    SELECT owner_id, account_id, date, sum(flow) AS flow FROM signed_transactions GROUP BY ALL
),
calendar AS (
    SELECT *, unnest(generate_series(start, snapshot_date, INTERVAL 1 DAY))::DATE AS date
    FROM latest_balance
    JOIN (SELECT owner_id, account_id, min(date) AS start FROM flows GROUP BY ALL)
        USING (owner_id, account_id)
),
daily AS (
    SELECT *, snapshot_value - coalesce(sum(flow) OVER (PARTITION BY owner_id, account_id
        ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS balance
    FROM calendar LEFT JOIN flows USING (owner_id, account_id, date)
),
overdrawn AS (
    SELECT *, date - (row_number() OVER (PARTITION BY owner_id, account_id ORDER BY date))::INT
        AS run
    FROM daily WHERE balance < 0
)
SELECT owner_id, account_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
    min(balance)::DECIMAL(24, 2) AS lowest_balance, bool_or(date = snapshot_date) AS ongoing
FROM overdrawn GROUP BY owner_id, account_id, run
