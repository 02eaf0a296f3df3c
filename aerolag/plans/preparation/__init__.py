"""Jobs that validate, clean, encode and split data before training."""
