SELECT isin, date, close_price, (close_price * 10000) / lag(close_price * 10000) OVER history - 1
        AS daily_return,
    max(close_price) OVER history AS peak
FROM security_prices WHERE close_price > 0
WINDOW history AS (PARTITION BY isin ORDER BY date)
