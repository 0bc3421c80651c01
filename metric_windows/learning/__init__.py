"""Models trained on window aggregates and vectors."""
