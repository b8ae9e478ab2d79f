SELECT table_name, id, count(*) AS row_count
FROM (
    SELECT 'accounts' AS table_name, id FROM accounts
    UNION ALL SELECT 'objekts', id FROM objekts
    UNION ALL SELECT 'units', id FROM units
    UNION ALL SELECT 'owner_relationships', id FROM owner_relationships
    UNION ALL SELECT 'customer_contracts', id FROM customer_contracts
)
GROUP BY table_name, id
HAVING count(*) > 1
