SELECT id, 'end_before_start' AS problem FROM owner_relationships WHERE end_date__c < start_date__c
UNION
SELECT link.id, 'building_mismatch'
FROM owner_relationships link JOIN units ON units.id = link.unit__c
WHERE link.parent_objekt__c <> units.objekt__c
UNION
SELECT a.id, 'same_owner_overlap'
FROM owner_relationships a JOIN owner_relationships b USING (unit__c, owner__c)
WHERE a.id <> b.id AND a.start_date__c IS NOT NULL AND b.start_date__c IS NOT NULL
  AND greatest(a.start_date__c, b.start_date__c) <= least(a.end_date__c, b.end_date__c, DATE '9999-12-31')
