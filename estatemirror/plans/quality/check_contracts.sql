SELECT id, 'unknown_building' AS problem FROM customer_contracts WHERE objekt__c NOT IN (SELECT id FROM objekts)
UNION
SELECT id, 'unknown_unit' FROM customer_contracts WHERE unit__c IS NOT NULL AND unit__c NOT IN (SELECT id FROM units)
UNION
SELECT c.id, 'building_mismatch'
FROM customer_contracts c JOIN units ON units.id = c.unit__c AND units.objekt__c <> c.objekt__c
UNION
SELECT id, 'unknown_kind' FROM customer_contracts WHERE coalesce(contract_kind, '') NOT IN ('management', 'SEV')
UNION
SELECT id, 'unit_missing' FROM customer_contracts WHERE contract_kind = 'SEV' AND unit__c IS NULL
UNION
SELECT id, 'covers_no_day' FROM customer_contracts WHERE start_date IS NULL OR end_date < start_date
