"""Data quality checks: rows rejected by silver, duplicates counted in gold, and producers' spellings and data types."""
