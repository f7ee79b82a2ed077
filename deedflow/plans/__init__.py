"""Jobs that read and write tables: ingest, refresh, incremental refresh, stored marts, and the
ready-made jobs over a folder of input tables."""
