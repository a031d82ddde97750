-- uses: latest_balance monthly_instalments
WITH months AS (
    SELECT owner_id, sum(snapshot_value)::DECIMAL(24, 2) AS starting_cash, last_day(unnest(
        generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH))) AS month_last_day
    FROM latest_balance GROUP BY owner_id
),
flows AS (
    SELECT m.*, coalesce(due, 0) AS instalments, (
        SELECT coalesce(sum(CASE WHEN is_expense THEN -amount ELSE amount END), 0)
        FROM planned_transactions p
        WHERE p.owner_id = m.owner_id AND start_date <= m.month_last_day
            AND (end_date IS NULL OR last_day(end_date) >= m.month_last_day)
            AND (lower(strip_accents(frequency)) = 'monthly'
                OR month(start_date) = month(m.month_last_day)))::DECIMAL(24, 2) AS planned_flow
    FROM months m LEFT JOIN monthly_instalments USING (owner_id, month_last_day)
)
SELECT owner_id, month_last_day, starting_cash, planned_flow, instalments::DOUBLE AS loan_due,
    (starting_cash + sum(planned_flow - instalments) OVER (
        PARTITION BY owner_id ORDER BY month_last_day))::DOUBLE AS projected_cash
FROM flows
