"""Writers: catalog tables (append, replace, insert-new), CSV and NDJSON landings."""
