"""Ingest CSV files delivered by senders, rejecting invalid files and lines."""
