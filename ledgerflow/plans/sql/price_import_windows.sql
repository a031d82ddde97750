-- uses: holding_spans
SELECT isin, ticker, greatest(first_day, quoted) AS start_import_date,
    last_day + 1 AS end_import_date
FROM (
    SELECT *, (SELECT coalesce(max(date), DATE '1900-01-01') FROM security_prices p
               WHERE p.isin = s.isin) AS quoted
    FROM holding_spans s)
WHERE last_day > quoted
