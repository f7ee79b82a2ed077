"""Inputs and storage: table readers, the ZIP walker, the download planner and fetcher, and the
versioned and append-only Parquet tables."""
