"""Readers and writers: tables, the event queue, zones, manifest, file metadata."""
