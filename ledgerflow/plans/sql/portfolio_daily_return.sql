-- uses: portfolio_daily_valuation
SELECT owner_id, date, count(*) AS positions, sum(capital_value)::DECIMAL(28, 4) AS capital_value,
    sum(cost_price)::DECIMAL(28, 4) AS cost_price, global_gain_rate,
    global_gain_rate_since_yesterday,
    round(max(global_gain_rate) OVER (PARTITION BY owner_id ORDER BY date) - global_gain_rate, 8)
        AS drawdown
FROM portfolio_daily_valuation
GROUP BY owner_id, date, global_gain_rate, global_gain_rate_since_yesterday
