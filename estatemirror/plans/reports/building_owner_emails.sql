SELECT objekt__c AS building_id,
       lower(coalesce(nullif(trim(person_email, ' '), ''), trim(email__c, ' '))) AS email,
       count(DISTINCT owner__c) AS owner_count, count(DISTINCT unit__c) AS unit_count
FROM owner_relationships JOIN accounts ON accounts.id = owner__c JOIN units ON units.id = unit__c
WHERE email <> ''
  AND start_date__c <= DATE '2025-03-01' AND (end_date__c IS NULL OR end_date__c >= DATE '2025-03-01')
GROUP BY building_id, email
