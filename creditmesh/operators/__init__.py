"""DataFrame operators, one module per area of the feature pipeline."""
