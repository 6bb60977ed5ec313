"""Generic DataFrame transformations with no card-specific logic."""
