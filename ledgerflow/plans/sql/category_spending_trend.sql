-- uses: monthly_spending_report
WITH monthly AS (
    SELECT owner_id, parent_category_id, month_first_day, sum(amount) AS amount
    FROM monthly_spending_report WHERE is_expense GROUP BY ALL
),
spine AS (
    SELECT owner_id, parent_category_id,
        unnest(generate_series(earliest, latest, INTERVAL 1 MONTH))::DATE AS month_first_day
    FROM (SELECT owner_id, parent_category_id, min(month_first_day) AS earliest
          FROM monthly GROUP BY ALL)
    JOIN (SELECT owner_id, max(month_first_day) AS latest FROM monthly GROUP BY 1) USING (owner_id)
),
filled AS (
    SELECT s.owner_id, s.parent_category_id, last_day(s.month_first_day) AS month_last_day,
        coalesce(amount, 0)::DECIMAL(24, 2) AS amount
    FROM spine s LEFT JOIN monthly m ON m.owner_id = s.owner_id
        AND m.parent_category_id IS NOT DISTINCT FROM s.parent_category_id
        AND m.month_first_day = s.month_first_day
)
SELECT *, (amount - lag(amount) OVER series)::DECIMAL(24, 2) AS month_change,
    (amount - lag(amount, 12) OVER series)::DECIMAL(24, 2) AS year_change,
    avg(amount) OVER (series ROWS 11 PRECEDING) AS average_12m,
    amount / nullif(sum(amount) OVER (PARTITION BY owner_id, month_last_day), 0) AS share
FROM filled
WINDOW series AS (PARTITION BY owner_id, parent_category_id ORDER BY month_last_day)
