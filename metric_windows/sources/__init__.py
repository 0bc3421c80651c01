"""Data sources and storage: feeds, the registry, saved scalers and stored tables."""
