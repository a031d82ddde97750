-- uses: added_securities
SELECT isin, name, 'Undefined' AS ticker, 'Undefined' AS type,
    (SELECT min(id) FROM lookups WHERE kind = 'currency' AND upper(abbreviation) = 'EUR')
        AS currency_id,
    NULL::VARCHAR AS market, file_id
FROM added_securities WHERE mode = 'batch'
