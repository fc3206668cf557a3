"""Column expressions: block hashing, path splitting, text lines, emails, metadata, labels."""
