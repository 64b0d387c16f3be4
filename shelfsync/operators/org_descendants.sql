-- Ancestor and descendant pairs with their shortest depth.
WITH RECURSIVE links AS (SELECT DISTINCT parent_org_id AS via, org_id AS child FROM org_units WHERE parent_org_id IS NOT NULL),
walk(ancestor_id, descendant_id, depth) USING KEY (ancestor_id, descendant_id) AS (
    SELECT via, child, 1 FROM links
    UNION
    SELECT w.ancestor_id, l.child, w.depth + 1 FROM walk w JOIN links l ON w.descendant_id = l.via
    WHERE NOT EXISTS (SELECT 1 FROM recurring.walk r WHERE r.ancestor_id = w.ancestor_id AND r.descendant_id = l.child))
SELECT ancestor_id, descendant_id, CAST(depth AS INTEGER) AS depth FROM walk
