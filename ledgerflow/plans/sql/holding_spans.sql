SELECT isin, ticker, min(date) FILTER (operation_type = 'purchase') AS first_day,
    CASE WHEN sum(quantity) FILTER (operation_type = 'purchase')
            = coalesce(sum(quantity) FILTER (operation_type = 'sale'), 0)
        THEN max(date) FILTER (operation_type = 'sale') ELSE DATE '2025-06-20' END AS last_day
FROM securities JOIN security_operations USING (isin)
WHERE lower(strip_accents(ticker)) <> 'undefined'
GROUP BY isin, ticker
HAVING first_day IS NOT NULL AND last_day IS NOT NULL
