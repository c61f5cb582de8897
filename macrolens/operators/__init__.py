"""DataFrame-to-DataFrame operators over the long observation tables."""
