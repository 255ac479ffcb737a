-- The JSON type and text of the last value of each top-level key in each delivered line.
SELECT source, line_id, year, month, key, type, value ->> '$' AS text
FROM ({{delivered_objects}}), json_each(doc) field
QUALIFY row_number() OVER (PARTITION BY source, line_id, key ORDER BY field.id DESC) = 1
