WITH used AS (
    SELECT id, type_of_unit__c, wohnflache__c::DOUBLE AS area, heizflache__c::DOUBLE AS heated
    FROM units
    WHERE type_of_unit__c IS NOT NULL AND wohnflache__c > 0
),
lines AS (
    SELECT type_of_unit__c, count(*) AS training_rows,
           CASE WHEN count(DISTINCT area) > 1 THEN regr_slope(heated, area) END AS slope,
           CASE WHEN count(DISTINCT area) > 1 THEN regr_intercept(heated, area) END AS intercept
    FROM used
    WHERE heated IS NOT NULL
    GROUP BY type_of_unit__c
)
SELECT id, type_of_unit__c, coalesce(training_rows, 0) AS training_rows, slope, intercept,
       intercept + slope * area AS estimated_area
FROM used LEFT JOIN lines USING (type_of_unit__c)
WHERE heated IS NULL
