"""Structured Streaming forms of the jobs: sources, state processors and job runners."""
