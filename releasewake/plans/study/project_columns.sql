-- All posts, narrowed to the columns that the study uses.
SELECT id, subreddit, year, month, num_comments FROM forum_submissions
