WITH RECURSIVE spelled AS (
    SELECT id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone, lower(trim(url, ' ')) AS site
    FROM merchant_records WHERE id <> 0
), contacts AS (
    SELECT id, 'phone' AS kind, phone AS contact FROM spelled WHERE length(phone) >= 7
    UNION
    SELECT id, 'site', site FROM spelled WHERE site <> ''
), links AS (
    SELECT DISTINCT a.id AS one, b.id AS other FROM contacts AS a JOIN contacts AS b USING (kind, contact)
), reach(id, member) AS (
    SELECT DISTINCT id, id FROM spelled
    UNION
    SELECT id, other FROM reach JOIN links ON one = member
)
SELECT id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY id
