"""Table readers with declared schemas, WKB geometry decoding and archive listings."""
