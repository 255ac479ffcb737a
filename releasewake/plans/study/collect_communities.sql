-- The tracked names, one per row, with how often the release list holds each.
SELECT subreddit, count(*) AS n_listed FROM releases GROUP BY subreddit
