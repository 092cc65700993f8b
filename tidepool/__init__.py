"""tidepool: a Spark-native lake for paged keyword-search feeds.

Raw search result pages (nested JSON, one page per line) are landed per batch
("bronze"), flattened into post and user rows ("silver"), and merged into
deduplicated, constraint-checked "curated" tables in which the newest batch
wins.  Every step is a DataFrame transformation, so Catalyst plans it and the
cluster runs it; the Python here only declares what to compute.
"""

__all__ = ["schemas", "session"]
