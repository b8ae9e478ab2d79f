WITH periods AS (
    SELECT unit__c, owner__c, start_date__c AS first_day, coalesce(end_date__c, DATE '9999-12-31') AS last_day
    FROM owner_relationships
    WHERE unit__c IS NOT NULL AND owner__c IS NOT NULL AND first_day <= last_day
)
SELECT c.id AS contract_id, owner__c, c.unit__c, start_date, min(first_day) AS owned_since
FROM customer_contracts c
LEFT JOIN periods ON periods.unit__c = c.unit__c AND start_date BETWEEN first_day AND last_day
WHERE contract_kind = 'SEV'
GROUP BY c.id, owner__c, c.unit__c, start_date
