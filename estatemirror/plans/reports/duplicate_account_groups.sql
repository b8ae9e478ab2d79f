WITH RECURSIVE written (id, kind, contact) AS (
    SELECT id, 'email', trim(unnest([person_email, email__c, email_2__pc, email_2__c]), ' ') FROM accounts
    UNION ALL
    SELECT id, 'bank', replace(bankverbindung_iban__c, ' ', '') FROM accounts
),
contacts AS (
    SELECT id, kind, translate(contact, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM written
    WHERE folded NOT IN ('', 'keine@unbekannt.example')
),
links AS (
    SELECT DISTINCT a.id, b.id AS other FROM contacts a JOIN contacts b USING (kind, folded) WHERE a.id <> b.id
),
connected AS (
    SELECT id, other FROM links
    UNION
    SELECT connected.id, links.other FROM connected JOIN links ON links.id = connected.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM connected GROUP BY id
