"""Envelope sources (batch and streaming), stored tables and the backlog cutoff."""
