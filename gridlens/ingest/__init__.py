"""Feed ingestion queries: response flattening, change detection and request planning."""
