WITH roles AS (
    UNPIVOT (
        SELECT id, eigentumer__c, eigentumer2__c, hausmeister__c, hausreinigung__c, elektro__c,
               heizung_sanitar__c, messdienstleister__c, schlusseldienst__c, versicherungsmakler__c,
               wasserschadenbehebung__c, winterdienst__c, management_companyold__c
        FROM objekts
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME role_name VALUE account_id
)
SELECT id, role_name AS column_name, account_id AS missing_key
FROM roles
WHERE account_id NOT IN (SELECT id FROM accounts)
