WITH cells AS (
    SELECT 'accounts' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM accounts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'objekts' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM objekts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'units' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM units)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'owner_relationships' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM owner_relationships)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count, row_count - count(cell) AS null_count,
       CASE WHEN data_type = 'VARCHAR' THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
       CASE WHEN data_type = 'VARCHAR' THEN max(length(cell))::INT END AS longest
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('accounts', 'objekts', 'units', 'owner_relationships')
GROUP BY table_name, column_name, data_type
