-- How much discussion each comment set off.
SELECT ancestor AS id, count(*) FILTER (steps = 1) AS n_children, count(*) AS n_descendants,
       max(steps)::INT AS height
FROM (SELECT unnest(ancestors) AS ancestor, unnest(range(len(ancestors), 0, -1)) AS steps
      FROM ({{reply_paths}}))
GROUP BY ancestor
