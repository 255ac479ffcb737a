-- Each title's data object; null if its document has none.
SELECT title_id, CASE WHEN json_type(doc, '$.data') = 'OBJECT' THEN doc -> '$.data' END AS data
FROM (SELECT DISTINCT title_id, CASE WHEN json_valid(payload) THEN payload END AS doc
      FROM title_docs)
