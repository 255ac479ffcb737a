-- The ten communities that share most of each community's commenters.
WITH audiences AS ({{human_audiences}})
SELECT subreddit, neighbour,
       (row_number() OVER (PARTITION BY subreddit ORDER BY jaccard DESC, neighbour))::INT
           AS position,
       n_shared, jaccard
FROM ({{audience_pairs}}) WHERE n_shared >= 2
QUALIFY position <= 10
