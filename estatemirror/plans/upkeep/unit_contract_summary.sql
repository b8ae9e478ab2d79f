SELECT units.id,
       count(DISTINCT c.id)::INT AS count_vertrage__c,
       count(DISTINCT c.id) FILTER (
           contract_kind = 'SEV' AND DATE '2025-03-01' BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
       )::INT AS count_active_sev_contracts__c,
       max(start_date) AS last_vertrag_start_date__c,
       max(end_date) AS last_vertrage_end_date__c
FROM units LEFT JOIN customer_contracts c ON c.unit__c = units.id
GROUP BY units.id
