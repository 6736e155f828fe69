"""Readers for the stored tables and the raw feeds."""

from postlens.sources.archive import normalize_posts, read_post_archive, read_table, table_path

__all__ = ["normalize_posts", "read_post_archive", "read_table", "table_path"]
