"""DataFrame-to-DataFrame operators: training, scoring, ingest, ranking, quality."""
