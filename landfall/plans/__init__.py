"""Whole jobs built from the operators: the incremental load and its variants."""
