-- The stored release list in its declared types, repeated rows included.
SELECT subreddit, year, month, day FROM releases
