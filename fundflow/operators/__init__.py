"""Domain-agnostic DataFrame operators that handle key skew."""
