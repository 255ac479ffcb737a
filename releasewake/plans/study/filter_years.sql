-- The posts of the study's years.
SELECT * FROM ({{project_columns}}) WHERE year = 2016 OR year >= 2019
