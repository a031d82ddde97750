-- The rows of load_lookups without their generated ids.
-- uses: account_mentions
WITH candidates AS (
    SELECT 'bank' AS kind, bank_id::VARCHAR AS code, turn FROM account_mentions
    WHERE bank_id NOT IN (SELECT id FROM lookups WHERE kind = 'bank')
    UNION ALL
    SELECT 'currency', currency, turn FROM account_mentions m
    ANTI JOIN lookups l ON l.kind = 'currency'
        AND lower(strip_accents(l.abbreviation)) = lower(strip_accents(m.currency))
    UNION ALL
    SELECT 'account_type', account_type, turn FROM account_mentions m
    ANTI JOIN lookups l ON l.kind = 'account_type'
        AND lower(strip_accents(l.name)) = lower(strip_accents(m.account_type))
)
SELECT kind, code, CASE WHEN kind = 'account_type' THEN code ELSE 'Undefined' END AS name,
    CASE WHEN kind = 'currency' THEN '-' END AS symbol,
    CASE WHEN kind = 'bank' THEN 'FR' END AS country,
    CASE WHEN kind = 'account_type' THEN code ILIKE '%checking%' END AS is_checking_account
FROM candidates
QUALIFY turn = min(turn) OVER (PARTITION BY kind, lower(strip_accents(code)))
