-- Which genres gain most comment activity from a release.
WITH communities AS (
    SELECT subreddit, genres,
           coalesce(sum(n_rows) FILTER (month_index = release_index - 1), 0) AS earlier,
           coalesce(sum(n_rows) FILTER (month_index = release_index), 0) AS later
    FROM (SELECT DISTINCT subreddit, genres,
                 year(aired_from) * 12 + month(aired_from) - 1 AS release_index
          FROM titles JOIN ({{title_catalog}}) USING (title_id) WHERE aired_from IS NOT NULL)
    LEFT JOIN ({{comment_months}}) USING (subreddit)
    GROUP BY subreddit, genres)
SELECT genre, count(*) AS n_communities, count(*) FILTER (later > earlier) AS n_grown,
       sum(earlier)::BIGINT AS previous_comments, sum(later)::BIGINT AS release_comments,
       sum(later) / nullif(sum(earlier), 0) AS lift
FROM (SELECT *, unnest(if(len(genres) = 0, ['(none)'], genres)) AS genre FROM communities)
GROUP BY genre
