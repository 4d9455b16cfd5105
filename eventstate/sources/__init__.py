"""Input readers and atomic table writes that never expose partial results."""
