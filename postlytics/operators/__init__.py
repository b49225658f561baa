"""DataFrame-to-DataFrame operators: ingest, reports, text, tables, sinks, ML."""
