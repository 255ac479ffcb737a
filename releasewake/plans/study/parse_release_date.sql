-- The first air date of every title document as year, month and day.
SELECT title_id, written.aired_from, year(parsed.aired_from)::INT AS year,
       month(parsed.aired_from)::INT AS month, day(parsed.aired_from)::INT AS day
FROM ({{extract_air_date}}) written JOIN ({{title_catalog}}) parsed USING (title_id)
