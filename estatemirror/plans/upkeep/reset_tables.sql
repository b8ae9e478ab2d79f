WITH surviving AS (
    SELECT * FROM owner_relationships link
    WHERE NOT EXISTS (FROM units WHERE units.id = link.unit__c)
      AND NOT EXISTS (FROM objekts WHERE objekts.id = link.parent_objekt__c)
),
blocking AS (SELECT count(*) FROM surviving WHERE owner__c IN (SELECT id FROM accounts))
SELECT 'units' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after, 0::BIGINT AS blocking_rows FROM units
UNION ALL SELECT 'objekts', count(*), 0, 0 FROM objekts
UNION ALL SELECT 'accounts', count(*), if((FROM blocking) > 0, count(*), 0), (FROM blocking) FROM accounts
UNION ALL SELECT 'owner_relationships', count(*), (SELECT count(*) FROM surviving), 0 FROM owner_relationships
