"""Domain-independent DataFrame operators designed to tolerate data skew."""
