-- uses: daily_price_returns
WITH held AS (
    SELECT owner_id, isin FROM security_operations WHERE date <= DATE '2025-06-20' GROUP BY ALL
    HAVING coalesce(sum(quantity) FILTER (operation_type = 'purchase'), 0)
        > coalesce(sum(quantity) FILTER (operation_type = 'sale'), 0)
),
pairs AS (
    SELECT a.isin AS isin_a, b.isin AS isin_b, count(*) AS households
    FROM held a JOIN held b ON a.owner_id = b.owner_id AND a.isin < b.isin GROUP BY ALL
),
moves AS (
    SELECT isin_a, isin_b, count(*) AS days, corr(a.daily_return, b.daily_return) AS pearson
    FROM pairs JOIN daily_price_returns a ON a.isin = isin_a
    JOIN daily_price_returns b ON b.isin = isin_b AND b.date = a.date
    WHERE a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL GROUP BY ALL
)
SELECT isin_a, isin_b, households, coalesce(days, 0) AS common_days,
    CASE WHEN days >= 30 AND isfinite(pearson) THEN pearson END AS correlation
FROM pairs LEFT JOIN moves USING (isin_a, isin_b)
