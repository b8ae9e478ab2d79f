SELECT DISTINCT link.id, owner__c, unit__c, parent_objekt__c, start_date__c, end_date__c,
       accounts.name AS owner_name, units.name AS unit_name, type_of_unit__c,
       objekts.name AS building_name, address_city
FROM owner_relationships link
LEFT JOIN accounts ON accounts.id = link.owner__c
LEFT JOIN units ON units.id = link.unit__c
LEFT JOIN objekts ON objekts.id = link.parent_objekt__c
