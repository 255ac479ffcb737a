-- The posts of the communities in the release list.
SELECT * FROM ({{project_columns}}) WHERE subreddit IN (SELECT subreddit FROM releases)
