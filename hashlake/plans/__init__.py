"""End-to-end jobs: models, marts, analytics, loads and the daily refresh.

Each job takes a SparkSession and the folder holding the raw tables and
returns a DataFrame; jobs that maintain stored tables also take a
:class:`hashlake.sinks.warehouse.Warehouse` (a private one is made when none
is given).  The DataFrame-level transforms they compose are public too, so a
job can be rebuilt over other sources.
"""
