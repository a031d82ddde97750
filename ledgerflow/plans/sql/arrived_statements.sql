-- uses: arrived_files ofx_blocks
SELECT f.file_id, s.statement::INT AS position, f.owner_id,
    s.fields['BANKID'].number AS bank_id, s.fields['ACCTID'].number AS account_id,
    s.fields['ACCTTYPE'].text AS account_type, s.fields['CURDEF'].text AS currency,
    l.fields['BALAMT'].amount AS balance, h.fields['DTSERVER'].day AS date
FROM arrived_files f
JOIN ofx_blocks h ON h.file_id = f.file_id AND h.part = 'file'
JOIN ofx_blocks s ON s.file_id = f.file_id AND s.part = 'statement'
JOIN ofx_blocks l ON l.file_id = f.file_id AND l.part = 'ledger' AND l.statement = s.statement
