"""Content analyses: threads, moderation, scores and vocabulary."""
