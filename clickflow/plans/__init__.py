"""Jobs that read and write the lakehouse layers, and queries over a folder
of stored tables."""
