"""Readers: project tables, CSV and NDJSON landings, date spines, HTTP fetches."""
