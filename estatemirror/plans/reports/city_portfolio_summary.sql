WITH housed AS (
    SELECT nullif(lower(trim(address_city, ' ')), '') AS city,
           nullif(lower(trim(type_of_unit__c, ' ')), '') AS unit_type,
           objekt__c, wohnflache__c, heizflache__c
    FROM units JOIN objekts ON objekts.id = units.objekt__c
)
SELECT CASE grouping(city, unit_type) WHEN 0 THEN 'city_type' WHEN 1 THEN 'city' ELSE 'all' END AS grain,
       city, unit_type, count(*) AS unit_count, count(DISTINCT objekt__c) AS building_count,
       sum(wohnflache__c)::DECIMAL(20, 2) AS floor_area, sum(heizflache__c)::DECIMAL(20, 2) AS heated_area
FROM housed
GROUP BY ROLLUP (city, unit_type)
