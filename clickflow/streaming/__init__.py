"""Structured Streaming: incremental ingestion of landing files, streaming
deduplication into clean events, and continuously maintained KPIs."""
