"""Batch jobs that combine operators with the I/O and run tracking that a study needs."""
