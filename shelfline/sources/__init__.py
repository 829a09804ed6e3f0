"""Sources: typed table scans and inbound batch readers."""
