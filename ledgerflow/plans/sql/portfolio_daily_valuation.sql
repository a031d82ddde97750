-- Money is rounded in whole-number arithmetic, from numerators over `bought`.
-- uses: costed_intervals
WITH priced AS (
    SELECT h.*, date, name, type, open_price, close_price,
        (close_price * 10000)::HUGEINT AS c, total_quantity * c AS worth,
        total_quantity * spent / bought AS cost,
        CASE WHEN spent <> 0 THEN total_quantity * (c * bought - spent) / bought END AS gain,
        list_transform(
            [spent, total_quantity * spent, total_quantity * (c * bought - spent)],
            lambda n: (sign(n) * sign(bought) * ((2 * abs(n) + abs(bought)) // (2 * abs(bought))))
                ::DECIMAL(28, 0) * 0.0001) AS money
    FROM costed_intervals h JOIN securities USING (isin) JOIN security_prices USING (isin)
    WHERE date BETWEEN valid_from AND valid_to
),
days AS (
    SELECT owner_id, date, sum(worth) AS total, sum(gain) * 1e8 / nullif(sum(cost), 0) AS scaled
    FROM priced GROUP BY ALL
),
changes AS (
    SELECT *, coalesce(scaled - lag(scaled) OVER (PARTITION BY owner_id ORDER BY date), 0) AS change
    FROM days
)
SELECT owner_id, account_id, isin, date, name, type, total_quantity,
    money[1]::DECIMAL(28, 4) AS unit_cost_price, money[2]::DECIMAL(28, 4) AS cost_price,
    open_price, close_price, (total_quantity * close_price)::DECIMAL(28, 4) AS capital_value,
    money[3]::DECIMAL(28, 4) AS capital_gain_value,
    round(worth * 100000000 / nullif(total, 0)) / 1e8 AS capital_rate,
    round((c * bought - spent) * 100000000 / nullif(spent, 0)) / 1e8 AS capital_gain_rate,
    round(scaled) / 1e8 AS global_gain_rate, round(change) / 1e8 AS global_gain_rate_since_yesterday
FROM priced JOIN changes USING (owner_id, date)
