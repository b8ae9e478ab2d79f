WITH roles AS (
    UNPIVOT (
        SELECT id, eigentumer__c, eigentumer2__c, hausmeister__c, hausreinigung__c, elektro__c,
               heizung_sanitar__c, messdienstleister__c, schlusseldienst__c, versicherungsmakler__c,
               wasserschadenbehebung__c, winterdienst__c, management_companyold__c
        FROM objekts
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME role_name VALUE account_id
)
SELECT role_name, account_id, accounts.name AS account_name,
       count(DISTINCT roles.id) AS building_count, count(units.id) AS unit_count,
       rank() OVER (PARTITION BY role_name ORDER BY building_count DESC) AS role_rank
FROM roles LEFT JOIN accounts ON accounts.id = account_id LEFT JOIN units ON units.objekt__c = roles.id
GROUP BY role_name, account_id, account_name
