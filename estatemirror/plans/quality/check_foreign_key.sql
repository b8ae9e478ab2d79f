SELECT *
FROM (
    SELECT 'units' AS table_name, id, 'objekt__c' AS column_name, objekt__c AS missing_key, 'objekts' AS parent_table
    FROM units WHERE objekt__c NOT IN (SELECT id FROM objekts)
    UNION
    SELECT 'owner_relationships', id, 'owner__c', owner__c, 'accounts'
    FROM owner_relationships WHERE owner__c NOT IN (SELECT id FROM accounts)
    UNION
    SELECT 'owner_relationships', id, 'unit__c', unit__c, 'units'
    FROM owner_relationships WHERE unit__c NOT IN (SELECT id FROM units)
    UNION
    SELECT 'owner_relationships', id, 'parent_objekt__c', parent_objekt__c, 'objekts'
    FROM owner_relationships WHERE parent_objekt__c NOT IN (SELECT id FROM objekts)
)
WHERE missing_key IS NOT NULL
