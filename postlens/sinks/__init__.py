"""Writers: search-index JSON documents and date-partitioned result tables."""
