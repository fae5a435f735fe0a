"""Generic DataFrame operators, independent of any particular feed."""
