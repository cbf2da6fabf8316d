"""Output writers. Each fails if its directory exists and marks it complete only after the write finishes."""
