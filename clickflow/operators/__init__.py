"""DataFrame -> DataFrame operators over raw and clean events."""
