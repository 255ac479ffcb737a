-- The keys and JSON types that the raw records really have over time.
SELECT f.source, key AS field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS n_lines, min(year * 100 + month) AS first_month,
       max(year * 100 + month) AS last_month, column_name IS NOT NULL AS declared
FROM ({{delivered_fields}}) f
LEFT JOIN ({{declared_columns}}) d ON f.source = d.source AND key = column_name
GROUP BY ALL
