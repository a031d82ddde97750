SELECT last_day(date) AS month_last_day, max(date) AS date FROM security_prices GROUP BY 1
