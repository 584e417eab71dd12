"""Models that predict values that have not been measured yet."""
