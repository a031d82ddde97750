-- uses: quote_normalize
WITH held AS (
    SELECT owner_id, account_id, isin,
        sum(CASE operation_type WHEN 'sale' THEN -quantity::BIGINT ELSE quantity END)::BIGINT
            AS total_quantity
    FROM security_operations WHERE operation_type IN ('purchase', 'sale') GROUP BY ALL
),
closes AS (
    SELECT isin, max(date) AS quote_date, arg_max(close_price, date) AS close_price
    FROM securities JOIN quote_normalize b USING (ticker)
    WHERE lower(strip_accents(ticker)) <> 'undefined' AND b.close_price IS NOT NULL GROUP BY isin
)
SELECT *, (total_quantity * close_price)::DECIMAL(28, 4) AS capital_value
FROM held LEFT JOIN closes USING (isin) WHERE total_quantity > 0
