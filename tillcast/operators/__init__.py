"""Domain-agnostic DataFrame operators that handle key skew without approximation."""
