"""Structured Streaming forms of the landing, audit, hashtag and merge jobs."""
