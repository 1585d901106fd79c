"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)`` and reads
its input tables from that folder."""
