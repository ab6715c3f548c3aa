"""Statistical disclosure control for aggregates, and the inference attacks that test it."""
