WITH counted AS (
    SELECT objekts.id,
           count(*) FILTER (type_of_unit__c = 'apartment')::INT AS apartment_unit__c,
           count(*) FILTER (type_of_unit__c = 'commercial')::INT AS gewerbeeinheiten__c,
           count(*) FILTER (type_of_unit__c = 'parking')::INT AS stellplatze__c
    FROM objekts LEFT JOIN units ON units.objekt__c = objekts.id
    GROUP BY objekts.id
)
SELECT id,
       anzahl_we__c - counted.apartment_unit__c AS difference_we__c,
       anzahl_gew__c - counted.gewerbeeinheiten__c AS difference_gew__c,
       anzahl_stellplaz__c - counted.stellplatze__c AS different_stellplatz__c,
       counted.apartment_unit__c + counted.gewerbeeinheiten__c AS total_houses_and_offices__c,
       anzahl_we__c + anzahl_gew__c AS wohn_gewerbeeinheiten__c
FROM objekts JOIN counted USING (id)
