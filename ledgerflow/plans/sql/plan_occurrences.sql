SELECT id AS plan_id, last_day(start_date + to_months((k * step)::INT)) AS due_month_last_day,
    owner_id, amount AS due_amount, (amount * (k + 1))::DECIMAL(24, 2) AS total_due_amount
FROM (
    SELECT *, unnest(range(1 + greatest(0, ceil(
        date_diff('month', start_date, coalesce(end_date, DATE '2025-06-20')) / step)::INT))) AS k
    FROM (SELECT *, CASE WHEN lower(strip_accents(frequency)) = 'monthly' THEN 1 ELSE 12 END AS step
          FROM planned_transactions))
