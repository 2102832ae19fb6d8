"""DataFrame-to-DataFrame steps of the signal pipeline."""
