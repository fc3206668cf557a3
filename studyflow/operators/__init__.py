"""DataFrame operators over whole catalog tables: versions, reports, listings, catalog sync,
access files, grants, users, lifecycle and audits."""
