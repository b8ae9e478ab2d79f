WITH holdings AS (
    SELECT DISTINCT owner__c, accounts.name AS owner_name, unit__c, objekt__c, wohnflache__c
    FROM owner_relationships JOIN accounts ON accounts.id = owner__c JOIN units ON units.id = unit__c
    WHERE start_date__c <= DATE '2025-03-01' AND (end_date__c IS NULL OR end_date__c >= DATE '2025-03-01')
)
SELECT owner__c AS account_id, owner_name, count(*) AS unit_count, count(*) FILTER (owners = 1) AS sole_units,
       count(DISTINCT objekt__c) AS building_count, sum(wohnflache__c)::DECIMAL(20, 2) AS floor_area
FROM (SELECT *, count(*) OVER (PARTITION BY unit__c) AS owners FROM holdings)
GROUP BY owner__c, owner_name
