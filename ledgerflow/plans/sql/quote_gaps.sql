-- uses: last_trading_days
WITH market_days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS number
    FROM (SELECT DISTINCT date FROM security_prices)
),
missing AS (
    SELECT h.isin, d.date, number - row_number() OVER (PARTITION BY h.isin ORDER BY d.date) AS run
    FROM (SELECT isin, min(date) AS earliest, max(date) AS latest FROM security_prices GROUP BY 1) h
    JOIN market_days d ON d.date BETWEEN earliest AND latest
    ANTI JOIN security_prices p ON p.isin = h.isin AND p.date = d.date AND close_price IS NOT NULL
)
SELECT isin, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days,
    bool_or(date IN (SELECT date FROM last_trading_days)) AS hits_month_end
FROM missing GROUP BY isin, run
