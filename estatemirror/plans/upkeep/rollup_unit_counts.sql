SELECT objekts.id,
       count(*) FILTER (type_of_unit__c = 'apartment')::INT AS apartment_unit__c,
       count(*) FILTER (type_of_unit__c = 'commercial')::INT AS gewerbeeinheiten__c,
       count(*) FILTER (type_of_unit__c = 'parking')::INT AS stellplatze__c
FROM objekts LEFT JOIN units ON units.objekt__c = objekts.id
GROUP BY objekts.id
