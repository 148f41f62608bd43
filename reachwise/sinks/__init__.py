"""Writers: per-brand stage tables, delimited and columnar files, catalog tables."""
