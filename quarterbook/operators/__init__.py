"""Generic DataFrame transformations with no filing-specific logic."""
