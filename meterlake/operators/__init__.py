"""Generic DataFrame operators that are independent of the trip schema."""
