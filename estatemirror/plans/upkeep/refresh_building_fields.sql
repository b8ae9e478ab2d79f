WITH counted AS (
    SELECT objekts.id,
           count(*) FILTER (type_of_unit__c = 'apartment')::INT AS apartment_unit__c,
           count(*) FILTER (type_of_unit__c = 'commercial')::INT AS gewerbeeinheiten__c,
           count(*) FILTER (type_of_unit__c = 'parking')::INT AS stellplatze__c
    FROM objekts LEFT JOIN units ON units.objekt__c = objekts.id
    GROUP BY objekts.id
),
terms AS (SELECT *, coalesce(end_date, DATE '9999-12-31') AS last_day FROM customer_contracts),
contracted AS (
    SELECT objekts.id,
           count(DISTINCT c.id)::INT AS total_vertrage__c,
           count(DISTINCT c.id) FILTER (
               start_date <= last_day AND 2025 BETWEEN year(start_date) AND year(last_day)
           )::INT AS in_management_this_year__c,
           count(DISTINCT c.id) FILTER (
               start_date <= last_day AND 2026 BETWEEN year(start_date) AND year(last_day)
           )::INT AS in_management_next_year__c,
           max(end_date) FILTER (contract_kind = 'management') AS verwaltervertragsende__c,
           max(end_date) FILTER (contract_kind = 'SEV') AS vertragsende_letzter_sev_vertrag__c,
           count(*) FILTER (contract_kind = 'management' AND end_date >= DATE '2025-03-01') > 0
               AS check_today_with_last_vertrage_date__c,
           count(*) FILTER (contract_kind = 'SEV' AND end_date >= DATE '2025-03-01') > 0
               AS check_today_with_last_sev_date__c
    FROM objekts LEFT JOIN terms c ON c.objekt__c = objekts.id
    GROUP BY objekts.id
)
SELECT counted.*,
       anzahl_we__c - counted.apartment_unit__c AS difference_we__c,
       anzahl_gew__c - counted.gewerbeeinheiten__c AS difference_gew__c,
       anzahl_stellplaz__c - counted.stellplatze__c AS different_stellplatz__c,
       counted.apartment_unit__c + counted.gewerbeeinheiten__c AS total_houses_and_offices__c,
       anzahl_we__c + anzahl_gew__c AS wohn_gewerbeeinheiten__c,
       contracted.* EXCLUDE (id),
       coalesce(objekt_id__c || ' ' || name, name) AS id_name__c
FROM objekts JOIN counted ON counted.id = objekts.id JOIN contracted ON contracted.id = objekts.id
