-- uses: quote_normalize
SELECT s.isin, b.date, b.open_price, b.close_price, b.high, b.low, b.volume,
    CASE WHEN p.id IS NULL THEN 'insert' ELSE 'update' END AS action,
    p.close_price AS old_close_price
FROM securities s
JOIN (SELECT isin, min(date) AS earliest, max(date) AS latest FROM security_prices GROUP BY isin) h
    ON h.isin = s.isin
JOIN quote_normalize b ON b.ticker = s.ticker AND b.date BETWEEN earliest AND latest
LEFT JOIN security_prices p ON p.isin = s.isin AND p.date = b.date
WHERE lower(strip_accents(s.ticker)) <> 'undefined' AND b.close_price IS NOT NULL
    AND (b.open_price, b.close_price, b.high, b.low, b.volume)
        IS DISTINCT FROM (p.open_price, p.close_price, p.high, p.low, p.volume)
