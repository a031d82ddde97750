-- uses: price_import_windows quote_normalize
SELECT isin, date, open_price, close_price, high, low, volume
FROM price_import_windows
JOIN quote_normalize USING (ticker)
ANTI JOIN security_prices USING (isin, date)
WHERE date >= start_import_date AND date < end_import_date
