"""Machine learning models that are trained on the logs, saved, and reloaded for scoring."""
