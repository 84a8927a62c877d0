"""Data quality checks for downloads, the raw extract, the feed and pipeline stages."""
