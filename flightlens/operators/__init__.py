"""DataFrame -> DataFrame operators: filters, ingest, sessions, reports, tracks."""
