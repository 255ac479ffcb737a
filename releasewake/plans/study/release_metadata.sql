-- Each community's release date according to its title's document.
SELECT subreddit, title_id, aired_from, year, month, day
FROM (SELECT DISTINCT * FROM titles)
LEFT JOIN (SELECT DISTINCT * FROM ({{parse_release_date}})) USING (title_id)
