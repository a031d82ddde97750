-- The label of every payee that a household has in the inbox or in the store.
-- uses: arrived_transactions
WITH payees AS (
    SELECT owner_id, payee,
        regexp_replace(upper(replace(payee, 'ß', 'SS')), '[\s\pZ\v\x85]{2,}', ' ', 'g') AS text
    FROM (SELECT owner_id, payee FROM arrived_transactions
          UNION SELECT owner_id, payee FROM bank_transactions)
    WHERE payee IS NOT NULL
),
matched AS (
    SELECT p.*, r.payee AS known_payee, '[\s\pZ\v\x85]+' AS gap
    FROM payees p
    LEFT JOIN category_rules r ON r.owner_id = p.owner_id AND contains(p.text, r.payee)
    QUALIFY row_number() OVER (
        PARTITION BY p.owner_id, p.payee ORDER BY strlen(r.payee) DESC, r.payee) = 1
)
SELECT owner_id, payee, coalesce(known_payee, (text)
        .regexp_replace('^[A-Z]\d{4}' || gap, '')
        .regexp_replace('(' || gap || '\d\d[/H]\d\d)+$', '')
        .regexp_replace(
            '(?s)^((VIR INST|WEB|DE|VERS|MLLE.|MLLE|MR.|MR|M.|M|M.OU|OU|MME|ET)' || gap || ')+', '')
        .regexp_replace('^' || gap || '|' || gap || '$', '', 'g')) AS clean_payee,
    known_payee IS NOT NULL AS known
FROM matched
