"""Readers and writers: table folders, listings, blob stores, file trees, rosters, portal tables."""
