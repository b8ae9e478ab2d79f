WITH copied (table_name, id, column_name, new_value, old_value) AS (
    SELECT 'units', units.id, 'objekt_text__c', objekts.name, objekt_text__c
    FROM units LEFT JOIN objekts ON objekts.id = units.objekt__c
    UNION
    SELECT 'owner_relationships', link.id, 'haus_unit_description__c', description__c, haus_unit_description__c
    FROM owner_relationships link LEFT JOIN units ON units.id = link.unit__c
    UNION
    SELECT 'owner_relationships', link.id, 'objekt_name__c', objekts.name, objekt_name__c
    FROM owner_relationships link LEFT JOIN objekts ON objekts.id = link.parent_objekt__c
)
SELECT table_name, id, column_name, new_value, new_value IS DISTINCT FROM old_value AS changed FROM copied
