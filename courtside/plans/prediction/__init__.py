"""Formula-based game prediction and its evaluation."""
