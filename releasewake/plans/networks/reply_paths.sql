-- Walks down from the comments without a parent; each comment reached lists its ancestors.
WITH RECURSIVE nodes AS (
    SELECT id, min(parent_id) AS link FROM forum_comments WHERE id IS NOT NULL GROUP BY id),
paths(id, top_link, ancestors) AS (
    SELECT id, link, []::VARCHAR[] FROM nodes n
    WHERE NOT EXISTS (FROM nodes p WHERE n.link = 't1_' || p.id)
    UNION ALL
    SELECT n.id, top_link, list_append(ancestors, p.id)
    FROM paths p JOIN nodes n ON n.link = 't1_' || p.id)
SELECT * FROM nodes LEFT JOIN paths USING (id)
