"""MLlib models: the per-(match, team) forest and the three-way match outcome forest."""
