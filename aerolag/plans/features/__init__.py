"""Jobs that compute features and build feature tables."""
