WITH RECURSIVE plain AS (
    SELECT vendor_id, list_transform(
        [vendor_add_zip, vendor_name, vendor_add_street],
        lambda t: nullif(translate(regexp_replace(trim(t, ' '), ' +', ' ', 'g'),
                                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')) AS t
    FROM vendor_list WHERE vendor_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.vendor_id AS a, b.vendor_id AS b
    FROM plain a JOIN plain b ON a.t[1] = b.t[1] AND (a.t[2] = b.t[2] OR a.t[3] = b.t[3])
),
reached AS (
    SELECT vendor_id, vendor_id AS other FROM plain
    UNION
    SELECT vendor_id, b FROM reached JOIN links ON a = other
)
SELECT vendor_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reached GROUP BY 1
