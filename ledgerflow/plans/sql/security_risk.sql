-- uses: daily_price_returns
SELECT isin, count(*) AS quotes, arg_max(close_price, date) / arg_min(close_price, date) AS growth,
    stddev_samp(daily_return) * sqrt(252) AS volatility, max(1 - close_price / peak) AS max_drawdown
FROM daily_price_returns GROUP BY isin
