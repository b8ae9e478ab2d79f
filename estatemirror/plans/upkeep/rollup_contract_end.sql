SELECT objekts.id,
       max(end_date) FILTER (contract_kind = 'management') AS verwaltervertragsende__c,
       max(end_date) FILTER (contract_kind = 'SEV') AS vertragsende_letzter_sev_vertrag__c
FROM objekts LEFT JOIN customer_contracts c ON c.objekt__c = objekts.id
GROUP BY objekts.id
