"""Generic DataFrame operators that stay distributed under heavy data skew."""
