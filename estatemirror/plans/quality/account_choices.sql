SELECT *
FROM (
    SELECT id, 'account_type__c' AS column_name, trim(unnest(split(account_type__c, ';')), ' ') AS choice FROM accounts
    UNION
    SELECT id, 'contacttype__pc', trim(unnest(split(contacttype__pc, ';')), ' ') FROM accounts
)
WHERE choice <> ''
