-- uses: portfolio_daily_valuation last_trading_days
SELECT owner_id, account_id, month_last_day, date AS trading_day, count(*) AS positions,
    sum(capital_value)::DECIMAL(28, 4) AS value
FROM portfolio_daily_valuation JOIN last_trading_days USING (date) GROUP BY ALL
