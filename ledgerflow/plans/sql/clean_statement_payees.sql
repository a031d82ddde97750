-- uses: payee_labels ofx_transaction_scan
SELECT * FROM payee_labels SEMI JOIN ofx_transaction_scan USING (owner_id, payee)
