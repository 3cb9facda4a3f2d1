"""End-to-end jobs over the landed tables: layers, reports and query entry points."""
