WITH gone_buildings AS (SELECT id FROM objekts WHERE verwaltungsstatus__c = 'ended'),
gone_units AS (SELECT id FROM units WHERE objekt__c IN (FROM gone_buildings))
SELECT 'objekts' AS table_name, id, 'chosen' AS cause FROM gone_buildings
UNION SELECT 'units', id, 'building' FROM gone_units
UNION
SELECT 'owner_relationships', id, if(parent_objekt__c IN (FROM gone_buildings), 'building', 'unit')
FROM owner_relationships
WHERE parent_objekt__c IN (FROM gone_buildings) OR unit__c IN (FROM gone_units)
