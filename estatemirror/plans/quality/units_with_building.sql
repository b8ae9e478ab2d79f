SELECT units.id AS unit_id, units.name AS unit_name, type_of_unit__c, objekts.name AS building_name, address_city
FROM units JOIN objekts ON objekts.id = units.objekt__c
