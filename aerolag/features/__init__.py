"""Flight features as DataFrame transforms, and the feature sets that the models use."""
