"""Batch jobs that combine operators with sources and sinks, and are safe to rerun if interrupted."""
