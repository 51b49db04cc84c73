"""Readers and writers at the edges of the lakehouse: landing JSON Lines,
Parquet tables (plain and date-partitioned), JSON exports and lineage."""
