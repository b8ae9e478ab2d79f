WITH RECURSIVE
-- Each account with itself and every account above it.
above (id, ancestor) AS (
    SELECT id, id FROM accounts
    UNION
    SELECT above.id, parent.id
    FROM above JOIN accounts child ON child.id = ancestor JOIN accounts parent ON parent.id = child.parent_id
),
tops AS (
    SELECT id AS ancestor, if(parent_id <> id, 'broken', 'ok') AS status
    FROM accounts
    WHERE parent_id IS NULL OR parent_id = id OR parent_id NOT IN (SELECT id FROM accounts)
)
SELECT id, max(tops.ancestor) AS root_id, CASE WHEN count(status) > 0 THEN (count(*) - 1)::INT END AS depth,
       coalesce(max(status), 'cycle') AS status
FROM above LEFT JOIN tops ON tops.ancestor = above.ancestor
GROUP BY id
