"""Team ratings, win-loss records and pregame features."""
