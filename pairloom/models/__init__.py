"""Models trained on the counts and the mined graph."""
