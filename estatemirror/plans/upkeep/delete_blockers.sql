WITH chosen AS (SELECT id FROM accounts WHERE account_source = 'Import'),
roles AS (
    UNPIVOT (
        SELECT id, eigentumer__c, eigentumer2__c, hausmeister__c, hausreinigung__c, elektro__c,
               heizung_sanitar__c, messdienstleister__c, schlusseldienst__c, versicherungsmakler__c,
               wasserschadenbehebung__c, winterdienst__c, management_companyold__c
        FROM objekts
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME role_name VALUE account_id
),
pointers (table_name, id, column_name, account_id) AS (
    SELECT 'accounts', id, 'parent_id', parent_id FROM accounts WHERE id NOT IN (FROM chosen)
    UNION SELECT 'objekts', id, role_name, account_id FROM roles
    UNION SELECT 'owner_relationships', id, 'owner__c', owner__c FROM owner_relationships
)
SELECT * FROM pointers WHERE account_id IN (FROM chosen)
