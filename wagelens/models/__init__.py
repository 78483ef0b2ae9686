"""Models that are trained on one release, saved, and then used to score later releases."""
