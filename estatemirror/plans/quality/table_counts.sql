SELECT 'accounts' AS table_name, count(*) AS total FROM accounts
UNION ALL SELECT 'objekts', count(*) FROM objekts
UNION ALL SELECT 'units', count(*) FROM units
