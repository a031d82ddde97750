WITH answers AS (
    SELECT *, list_transform(['Open', 'Close', 'High', 'Low', 'Volume'], lambda wanted:
        list_filter(series, lambda entry: entry.name = wanted || '_' || ticker)[1]) AS five
    FROM market_feed WHERE error IS NULL
),
bars AS (
    SELECT ticker, date, fetched_at, response_id, n,
        list_transform(five, lambda entry: entry.points[n]) AS bar
    FROM (SELECT *, unnest(dates) AS date, generate_subscripts(dates, 1) AS n
          FROM answers WHERE list_count(five) = 5)
    WHERE date IS NOT NULL
)
SELECT ticker, date,
    try_cast(bar[1]::VARCHAR AS DECIMAL(10, 4)) AS open_price,
    try_cast(bar[2]::VARCHAR AS DECIMAL(10, 4)) AS close_price,
    try_cast(bar[3]::VARCHAR AS DECIMAL(10, 4)) AS high,
    try_cast(bar[4]::VARCHAR AS DECIMAL(10, 4)) AS low,
    try_cast(round(bar[5]) AS BIGINT) AS volume, response_id
FROM bars
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY fetched_at DESC, response_id DESC, n DESC) = 1
