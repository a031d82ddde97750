-- uses: ofx_blocks arrived_statements
SELECT e.file_id,
    (row_number() OVER (PARTITION BY e.file_id ORDER BY e.statement, e.entry))::INT AS position,
    s.owner_id, s.account_id, fields['FITID'].number AS transaction_id,
    fields['DTPOSTED'].day AS date, fields['TRNAMT'].amount AS amount,
    fields['NAME'].text AS payee, fields['MEMO'].text AS memo
FROM ofx_blocks e JOIN arrived_statements s ON s.file_id = e.file_id AND s.position = e.statement
WHERE e.part = 'entry'
