"""Jobs that evaluate predictions and features."""
