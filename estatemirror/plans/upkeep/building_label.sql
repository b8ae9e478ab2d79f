SELECT id, coalesce(objekt_id__c || ' ' || name, name) AS id_name__c FROM objekts
