"""Column expressions over documents, payloads, timestamps and money."""
