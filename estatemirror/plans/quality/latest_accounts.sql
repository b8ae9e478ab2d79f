SELECT id, name, person_email, account_type__c, last_modified_date
FROM accounts
QUALIFY row_number() OVER (ORDER BY last_modified_date DESC, id) <= 5
