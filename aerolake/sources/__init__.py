"""Data sources: data directories, topics, paginated web APIs and ordered replays."""
