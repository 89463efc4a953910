"""Composed jobs: the topic model, message preparation and ready-made jobs."""
