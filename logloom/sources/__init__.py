"""Log feed readers and table storage."""
