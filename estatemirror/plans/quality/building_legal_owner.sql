SELECT objekts.id AS building_id, objekts.name AS building_name,
       accounts.id AS account_id, accounts.name AS owner_name, person_email AS owner_email
FROM objekts JOIN accounts ON accounts.id = objekts.eigentumer__c
