-- The condition under which an archive row belongs to the study subset.
subreddit IN (SELECT subreddit FROM titles)
AND (year = 2016 OR year >= 2019) AND month IN (3, 4, 9, 10)
