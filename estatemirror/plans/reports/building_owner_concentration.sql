WITH sizes AS (
    SELECT objekt__c AS id, count(*) AS unit_count FROM units WHERE objekt__c IN (SELECT id FROM objekts) GROUP BY 1
),
leaders AS (
    SELECT objekt__c AS id, owner__c, count(DISTINCT unit__c) AS held, count(*) OVER (PARTITION BY objekt__c) AS owners
    FROM owner_relationships JOIN units ON units.id = unit__c
    WHERE owner__c IS NOT NULL
      AND start_date__c <= DATE '2025-03-01' AND (end_date__c IS NULL OR end_date__c >= DATE '2025-03-01')
    GROUP BY objekt__c, owner__c
    QUALIFY row_number() OVER (PARTITION BY objekt__c ORDER BY held DESC, owner__c) = 1
)
SELECT id, unit_count, coalesce(owners, 0) AS owner_count, owner__c AS top_owner,
       coalesce(held, 0) AS top_owner_units, coalesce(held, 0) / unit_count AS top_share
FROM sizes LEFT JOIN leaders USING (id)
