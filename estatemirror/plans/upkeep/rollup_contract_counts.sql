WITH terms AS (SELECT *, coalesce(end_date, DATE '9999-12-31') AS last_day FROM customer_contracts)
SELECT objekts.id,
       count(DISTINCT c.id)::INT AS total_vertrage__c,
       count(DISTINCT c.id) FILTER (
           start_date <= last_day AND 2025 BETWEEN year(start_date) AND year(last_day)
       )::INT AS in_management_this_year__c,
       count(DISTINCT c.id) FILTER (
           start_date <= last_day AND 2026 BETWEEN year(start_date) AND year(last_day)
       )::INT AS in_management_next_year__c
FROM objekts LEFT JOIN terms c ON c.objekt__c = objekts.id
GROUP BY objekts.id
