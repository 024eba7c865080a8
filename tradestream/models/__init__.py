"""Models trained on archived data, and pretrained models supplied by the caller."""
