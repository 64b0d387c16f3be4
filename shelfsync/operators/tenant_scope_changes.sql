WITH before AS (
    SELECT i.item_id, b.parent_org_id AS tenant_id, i.branch_id
    FROM prior_items i
    JOIN prior_org_units b ON b.org_id = i.branch_id
    JOIN prior_org_units s ON s.org_id = b.parent_org_id AND s.org_level = 2
), today AS (
    SELECT i.item_id, i.title_id, b.parent_org_id AS tenant_id, i.branch_id
    FROM item_records i
    JOIN org_units b ON b.org_id = i.branch_id
    JOIN org_units s ON s.org_id = b.parent_org_id AND s.org_level = 2
)
SELECT DISTINCT item_id, today.title_id, before.tenant_id AS from_tenant_id,
       today.tenant_id AS to_tenant_id, before.branch_id AS from_branch_id,
       today.branch_id AS to_branch_id
FROM before JOIN today USING (item_id)
WHERE before.tenant_id <> today.tenant_id
