"""Readers: input tables, JSON files, API envelopes, snapshots and web pages."""
