"""Data quality checks on the feed's volume, delivery and field values."""
