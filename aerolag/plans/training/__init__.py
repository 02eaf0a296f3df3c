"""Jobs that train, tune, compare and apply the delay models."""
