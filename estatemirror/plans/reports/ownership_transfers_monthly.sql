WITH periods AS (
    SELECT unit__c, owner__c, start_date__c AS first_day, coalesce(end_date__c, DATE '9999-12-31') AS last_day
    FROM owner_relationships
    WHERE unit__c IS NOT NULL AND owner__c IS NOT NULL AND first_day <= last_day
),
acquired AS (
    SELECT DISTINCT unit__c, owner__c, first_day
    FROM periods this
    WHERE EXISTS (FROM periods other WHERE other.unit__c = this.unit__c AND other.first_day < this.first_day)
      AND NOT EXISTS (
          FROM periods other
          WHERE other.unit__c = this.unit__c AND other.owner__c = this.owner__c
            AND this.first_day - 1 BETWEEN other.first_day AND other.last_day
      )
)
SELECT date_trunc('month', first_day)::DATE AS month_start, count(*) AS acquisitions,
       count(DISTINCT unit__c) AS unit_count, count(DISTINCT owner__c) AS buyer_count,
       (sum(count(*)) OVER (ORDER BY month_start))::BIGINT AS running_total
FROM acquired
GROUP BY month_start
