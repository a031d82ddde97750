-- uses: portfolio_daily_valuation last_trading_days
SELECT owner_id, month_last_day, type, count(*) AS securities, sum(held)::DECIMAL(28, 4) AS value,
    sum(held) / nullif(sum(sum(held)) OVER (PARTITION BY owner_id, month_last_day), 0) AS share,
    first(isin ORDER BY held DESC, isin) AS largest_isin
FROM (
    SELECT owner_id, month_last_day, type, isin, sum(capital_value) AS held
    FROM portfolio_daily_valuation JOIN last_trading_days USING (date)
    WHERE capital_value IS NOT NULL GROUP BY ALL)
GROUP BY owner_id, month_last_day, type
