"""DataFrame operators: ingest, spikes, windows, thresholds, archive and reports."""
