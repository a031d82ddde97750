-- Position changes, with the average cost as a fraction: `spent` ten-thousandths over `bought`.
WITH days AS (
    SELECT owner_id, account_id, isin, date,
        sum(CASE operation_type WHEN 'sale' THEN -quantity::BIGINT ELSE quantity END)::BIGINT
            AS quantity_change
    FROM security_operations WHERE operation_type IN ('purchase', 'sale') GROUP BY ALL
),
costs AS (
    SELECT d.*, sum(quantity * (net_unit_price * 10000)::HUGEINT) AS spent,
        nullif(sum(quantity), 0) AS bought
    FROM days d LEFT JOIN (FROM security_operations WHERE operation_type = 'purchase') p
        ON p.owner_id = d.owner_id AND p.isin = d.isin AND p.date <= d.date
    GROUP BY ALL
)
SELECT *,
    (sum(quantity_change) OVER (PARTITION BY owner_id, account_id, isin ORDER BY date))::BIGINT
    AS total_quantity
FROM costs
