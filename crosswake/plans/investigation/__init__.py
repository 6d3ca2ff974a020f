"""Evidence on detected events and reported incidents."""
