SELECT objekts.id,
       count(*) FILTER (contract_kind = 'management' AND end_date >= DATE '2025-03-01') > 0
           AS check_today_with_last_vertrage_date__c,
       count(*) FILTER (contract_kind = 'SEV' AND end_date >= DATE '2025-03-01') > 0
           AS check_today_with_last_sev_date__c
FROM objekts LEFT JOIN customer_contracts c ON c.objekt__c = objekts.id
GROUP BY objekts.id
