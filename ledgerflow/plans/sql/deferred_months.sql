-- Each deferred month k, with the balance and the interest of the year that it belongs to.
WITH RECURSIVE walk AS (
    SELECT id AS loan_id, owner_id, flat_rate_value AS rate, first_installment_date, 1 AS k,
        last_day(subscription_date) AS month_last_day, month_last_day AS year_start,
        amount::DOUBLE AS balance,
        (11 + (day(first_installment_date) - day(subscription_date)) / day(month_last_day))
            * balance * rate / 12 AS accrued
    FROM loans
    UNION ALL
    SELECT loan_id, owner_id, rate, first_installment_date, k + 1, last_day(month_last_day + 1),
        CASE WHEN k % 12 = 0 THEN last_day(month_last_day + 1) ELSE year_start END,
        CASE WHEN k % 12 = 0 THEN balance + accrued ELSE balance END,
        CASE WHEN k % 12 = 0 THEN (balance + accrued) * rate ELSE accrued END
    FROM walk
    WHERE first_installment_date > CASE WHEN k % 12 = 0 THEN year_start + INTERVAL 12 MONTH
        ELSE month_last_day + INTERVAL 1 MONTH END
)
FROM walk
