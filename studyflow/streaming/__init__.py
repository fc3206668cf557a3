"""Structured Streaming jobs over listing snapshots and fetched blobs.

Every job runs with a checkpoint location, and every micro-batch writes into its own
folder that counts only once committed, so a restart neither skips nor repeats work.
"""
