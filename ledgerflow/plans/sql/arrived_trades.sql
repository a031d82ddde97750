-- Amounts are whole numbers of their last place here, so that halves go to even exactly.
-- uses: arrived_lines
WITH written AS (
    SELECT file_id, line, owner_id, account_id, name, isin,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN date_text
            WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4}')
            THEN date_text[7:10] || '-' || date_text[4:5] || '-' || date_text[1:2] END AS iso_date,
        CASE WHEN upper(label) LIKE '%ACHAT%' THEN 'purchase'
            WHEN upper(label) LIKE '%VENTE%' THEN 'sale'
            WHEN label IS NOT NULL THEN 'tax' END AS operation_type,
        CASE WHEN regexp_full_match(quantity_text, '[+-]?\d+')
            THEN try_cast(quantity_text AS INT) END AS quantity,
        list_transform([net_text, coalesce(fees_text, '0')], lambda text: (try_cast(replace(
            regexp_extract(regexp_replace(text, '[\s\pZ\v\x85]', '', 'g'), '\d+([.,]\d+)?'),
            ',', '.') AS DECIMAL(24, 12)) * 1000000000000)::HUGEINT) AS fine
    FROM arrived_lines WHERE isin IS NOT NULL
),
amounts AS (
    SELECT *,
        (fine[1] + 49999999 + fine[1] // 100000000 % 2) // 100000000 AS any_net,
        (fine[2] + 4999999999 + fine[2] // 10000000000 % 2) // 10000000000 AS any_fees,
        CASE WHEN any_net < 1e10 THEN any_net END AS net,
        CASE WHEN any_fees < 1e10 THEN any_fees END AS cents,
        net + cents * CASE WHEN operation_type = 'sale' THEN 100 ELSE -100 END AS any_gross,
        CASE WHEN abs(any_gross) < 1e10 THEN any_gross END AS gross,
        nullif(abs(quantity::HUGEINT), 0) AS units
    FROM written
),
priced AS (
    SELECT *, list_transform([net, gross], lambda amount: sign(amount) * sign(quantity)
        * ((2 * abs(amount) + units - 1 + abs(amount) // units % 2) // (2 * units))) AS per_unit
    FROM amounts
)
SELECT file_id, line, owner_id, account_id,
    CASE WHEN iso_date NOT LIKE '0000%' THEN try_cast(iso_date AS DATE) END AS date,
    isin, operation_type, quantity,
    (net::BIGINT * 0.0001)::DECIMAL(10, 4) AS net_amount,
    (cents::BIGINT * 0.01)::DECIMAL(10, 2) AS fees,
    (gross::BIGINT * 0.0001)::DECIMAL(10, 4) AS gross_amount,
    (per_unit[1]::BIGINT * 0.0001)::DECIMAL(10, 4) AS net_unit_price,
    (per_unit[2]::BIGINT * 0.0001)::DECIMAL(10, 4) AS gross_unit_price, name
FROM priced
