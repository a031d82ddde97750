-- uses: costed_positions
WITH costed AS (
    SELECT o.*, operation_type = 'sale' AS sale,
        (sign(quantity * spent) * sign(bought)
            * ((2 * abs(quantity * spent) + abs(bought)) // (2 * abs(bought))))::DECIMAL(28, 0)
            * 0.0001 AS cost
    FROM security_operations o LEFT JOIN costed_positions USING (owner_id, account_id, isin, date)
)
SELECT owner_id, isin, year(date)::INT AS year,
    coalesce(sum(quantity) FILTER (sale), 0)::BIGINT AS quantity_sold,
    coalesce(sum(net_amount) FILTER (sale), 0)::DECIMAL(28, 4) AS proceeds,
    coalesce(sum(net_amount - cost) FILTER (sale), 0)::DECIMAL(28, 4) AS realized_gain,
    count(*) FILTER (sale AND cost IS NULL) AS uncosted_sales,
    coalesce(sum(fees), 0)::DECIMAL(24, 2) AS fees,
    coalesce(sum(net_amount) FILTER (operation_type = 'tax'), 0)::DECIMAL(28, 4) AS taxes
FROM costed GROUP BY ALL
