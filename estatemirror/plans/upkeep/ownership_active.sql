SELECT DISTINCT id,
       (DATE '2025-03-01' BETWEEN start_date__c AND end_date__c) IS TRUE AS active__c,
       (DATE '2025-03-01' BETWEEN start_date__c AND coalesce(end_date__c, DATE '9999-12-31')) IS TRUE
           AS active_open_ended
FROM owner_relationships
