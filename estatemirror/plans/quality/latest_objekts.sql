SELECT id, name, address_city, property_manager__c, last_modified_date
FROM objekts
QUALIFY row_number() OVER (ORDER BY last_modified_date DESC, id) <= 5
