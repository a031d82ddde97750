-- The unrounded repayment months, once with the early payments and once without.
-- uses: deferred_months loan_prepayments
WITH RECURSIVE deferrals AS (
    SELECT loan_id, max(k) AS k, arg_max_null(balance, k) AS balance, unnest([1, 0]) AS prepaying
    FROM deferred_months GROUP BY loan_id
),
walk AS (
    SELECT loan_id, prepaying, k AS deferred, k, NULL::DOUBLE AS opening, NULL::DOUBLE AS interest,
        NULL::DOUBLE AS due, NULL::DOUBLE AS repaid,
        balance - (prepaying * coalesce(prepaid, 0))::DOUBLE AS closing
    FROM deferrals LEFT JOIN loan_prepayments USING (loan_id, k)
    UNION ALL
    SELECT loan_id, prepaying, deferred, k, c, charged, instalment, instalment - c * i + e,
        c + charged - e - instalment
    FROM (
        SELECT w.loan_id, prepaying, deferred, w.k + 1 AS k, closing AS c,
            flat_rate_value / 12 AS i, total_month_duration - w.k AS n,
            (prepaying * coalesce(prepaid, 0))::DOUBLE AS e,
            CASE WHEN w.k = deferred THEN c * flat_rate_value ELSE c * i END AS charged,
            CASE WHEN n = 0 THEN NULL WHEN i = 0 THEN c / n
                ELSE c * i / (1 - pow(1 + i, -n)) END AS instalment
        FROM walk w JOIN loans ON id = w.loan_id
        LEFT JOIN loan_prepayments p ON p.loan_id = w.loan_id AND p.k = w.k + 1
        WHERE w.k = deferred OR w.k < total_month_duration)
)
FROM walk WHERE k > deferred
