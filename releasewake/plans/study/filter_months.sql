-- The posts of the study's months of the year.
SELECT * FROM ({{project_columns}}) WHERE month IN (3, 4, 9, 10)
