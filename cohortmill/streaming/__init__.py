"""Structured Streaming jobs. Each stores its checkpoint and output under one root and resumes from there on restart."""
