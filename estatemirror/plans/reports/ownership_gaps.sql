WITH periods AS (
    SELECT unit__c, owner__c, start_date__c AS first_day, coalesce(end_date__c, DATE '9999-12-31') AS last_day
    FROM owner_relationships
    WHERE unit__c IS NOT NULL AND owner__c IS NOT NULL AND first_day <= last_day
),
gaps AS (
    SELECT ended.unit__c, ended.last_day + 1 AS gap_start, min(later.first_day) - 1 AS gap_end
    FROM periods ended JOIN periods later ON later.unit__c = ended.unit__c AND later.first_day > ended.last_day
    WHERE NOT EXISTS (
        FROM periods other
        WHERE other.unit__c = ended.unit__c AND ended.last_day + 1 BETWEEN other.first_day AND other.last_day
    )
    GROUP BY ended.unit__c, gap_start
)
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days FROM gaps
