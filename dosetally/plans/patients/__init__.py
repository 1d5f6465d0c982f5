"""Patient-level analysis of dose histories."""
