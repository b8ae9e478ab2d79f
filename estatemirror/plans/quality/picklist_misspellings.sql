WITH cells AS (
    FROM (SELECT 'accounts' AS table_name, salutation, account_source, industry FROM accounts)
    UNPIVOT (spelling FOR column_name IN (salutation, account_source, industry))
    UNION ALL
    FROM (SELECT 'objekts' AS table_name, address_city, verwaltungsstatus__c, type_weg_mv__c, priority__c FROM objekts)
    UNPIVOT (spelling FOR column_name IN (address_city, verwaltungsstatus__c, type_weg_mv__c, priority__c))
    UNION ALL
    FROM (SELECT 'units' AS table_name, type_of_unit__c, bauart__c FROM units)
    UNPIVOT (spelling FOR column_name IN (type_of_unit__c, bauart__c))
)
SELECT table_name, column_name, spelling, count(*) AS row_count,
       first_value(spelling) OVER (
           PARTITION BY table_name, column_name, lower(trim(spelling, ' ')) ORDER BY row_count DESC, spelling
       ) AS usual_spelling
FROM cells
WHERE trim(spelling, ' ') <> ''
GROUP BY table_name, column_name, spelling
QUALIFY spelling <> usual_spelling
