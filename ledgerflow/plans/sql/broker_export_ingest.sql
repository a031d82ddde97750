-- uses: added_operations
SELECT * EXCLUDE (mode) FROM added_operations WHERE mode = 'batch'
