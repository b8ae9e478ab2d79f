WITH RECURSIVE terms AS (
    SELECT objekt__c AS id, start_date, coalesce(end_date, DATE '9999-12-31') AS last_day
    FROM customer_contracts
    WHERE contract_kind = 'management'
),
reach AS (
    SELECT id, last_day FROM terms WHERE DATE '2025-03-01' BETWEEN start_date AND last_day
    UNION
    SELECT terms.id, terms.last_day
    FROM reach JOIN terms ON terms.id = reach.id AND reach.last_day + 1 BETWEEN terms.start_date AND terms.last_day
)
SELECT id, name, max(last_day) AS covered_until, (max(last_day) - DATE '2025-03-01')::INT AS days_left,
       (SELECT count(*) FROM units WHERE units.objekt__c = objekts.id) AS unit_count
FROM objekts JOIN reach USING (id)
GROUP BY id, name
HAVING max(last_day) <= DATE '2026-12-31'
