WITH checked (check_name, passes, modified) AS (
    SELECT 'total_accounts', true, last_modified_date FROM accounts
    UNION ALL SELECT 'total_objekts', true, last_modified_date FROM objekts
    UNION ALL SELECT 'total_units', true, last_modified_date FROM units
    UNION ALL SELECT 'units_with_building', objekt__c IN (SELECT id FROM objekts), last_modified_date FROM units
    UNION ALL
    SELECT 'objekts_with_record_owner', owner_id IN (SELECT id FROM accounts), last_modified_date FROM objekts
    UNION ALL
    SELECT 'objekts_with_legal_owner', eigentumer__c IN (SELECT id FROM accounts), last_modified_date FROM objekts
    UNION ALL SELECT 'objekts_missing_city', address_city IS NULL, last_modified_date FROM objekts
    UNION ALL SELECT 'accounts_with_email', person_email IS NOT NULL, last_modified_date FROM accounts
),
checks (check_name) AS (
    VALUES ('total_accounts'), ('total_objekts'), ('total_units'), ('units_with_building'),
           ('objekts_with_record_owner'), ('objekts_with_legal_owner'), ('objekts_missing_city'),
           ('accounts_with_email')
)
SELECT check_name, count(*) FILTER (passes) AS row_count, count(modified) AS table_rows,
       max(modified) FILTER (passes) AS latest_modified
FROM checks LEFT JOIN checked USING (check_name)
GROUP BY check_name
