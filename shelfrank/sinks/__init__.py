"""Outputs: text line formats and their readers, daily snapshots, the stored
index, and publishing keyed rows to a key-value store."""
