WITH periods AS (
    SELECT unit__c, start_date__c AS first_day, coalesce(end_date__c, DATE '9999-12-31') AS last_day
    FROM owner_relationships
    WHERE owner__c IS NOT NULL AND first_day <= last_day
)
SELECT id, name, objekt__c,
       (SELECT max(last_day) FROM periods WHERE unit__c = units.id AND last_day < DATE '2025-03-01') AS last_owned,
       (SELECT min(first_day) FROM periods WHERE unit__c = units.id AND first_day > DATE '2025-03-01') AS next_owned
FROM units
WHERE NOT EXISTS (FROM periods WHERE unit__c = units.id AND DATE '2025-03-01' BETWEEN first_day AND last_day)
