WITH RECURSIVE
-- Each account with itself and every account above it.
above (id, ancestor) AS (
    SELECT id, id FROM accounts
    UNION
    SELECT above.id, parent.id
    FROM above JOIN accounts child ON child.id = ancestor JOIN accounts parent ON parent.id = child.parent_id
),
owned AS (SELECT eigentumer__c AS id, count(*) AS buildings FROM objekts GROUP BY eigentumer__c)
SELECT ancestor AS id, count(*) AS member_count, sum(account_balance)::DECIMAL(38, 0) AS total_balance,
       coalesce(sum(buildings), 0)::BIGINT AS building_count
FROM above JOIN accounts ON accounts.id = above.id LEFT JOIN owned ON owned.id = above.id
GROUP BY ancestor
