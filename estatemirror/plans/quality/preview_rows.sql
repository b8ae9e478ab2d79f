(SELECT 'accounts' AS table_name, id, name, last_modified_date FROM accounts ORDER BY id LIMIT 10)
UNION ALL (SELECT 'objekts', id, name, last_modified_date FROM objekts ORDER BY id LIMIT 10)
UNION ALL (SELECT 'units', id, name, last_modified_date FROM units ORDER BY id LIMIT 10)
