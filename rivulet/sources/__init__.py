"""Data sources: drop folders, stored layers and the notes corpus."""
