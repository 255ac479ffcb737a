"""Column expressions for authors, links, community names and free text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Forum placeholders for accounts or content deleted by the owner or removed by a moderator.
DELETED = "[deleted]"
REMOVED = "[removed]"

# Type prefixes that indicate whether a link refers to a post or a comment.
POST_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"

_TERM_PATTERN = r"[\p{L}\p{N}]+"
_MENTION_PATTERN = r"(?<![A-Za-z0-9_])[rR]/([A-Za-z0-9_]+)"


def has_author() -> Column:
    """Check whether the row has a known, non-deleted author."""
    return F.col("author") != DELETED


def known_author() -> Column:
    """Return the row's author, or null if the account was deleted."""
    return F.when(has_author(), F.col("author"))


def _id_after(prefix: str, link: Column) -> Column:
    return F.when(link.startswith(prefix), F.substr(link, F.lit(len(prefix) + 1)))


def post_id_of(link: Column) -> Column:
    """Extract the post id from a link, or null if it does not refer to a post."""
    return _id_after(POST_PREFIX, link)


def comment_id_of(link: Column) -> Column:
    """Extract the comment id from a link, or null if it does not refer to a comment."""
    return _id_after(COMMENT_PREFIX, link)


def has_content(text: Column) -> Column:
    """Check that the text is not empty, deleted or removed."""
    return ~text.isin("", DELETED, REMOVED)


def fold_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def terms(text: Column) -> Column:
    """Tokenize text into lowercase terms of consecutive Unicode letters and numbers, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)


def extract_subreddit_mentions(text: Column) -> Column:
    """Extract the distinct subreddits mentioned as ``r/name``, with ASCII letters lowercased."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(_MENTION_PATTERN), 1), fold_ascii)
    )
