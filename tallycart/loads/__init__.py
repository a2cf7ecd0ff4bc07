"""Tables updated incrementally from daily loads and catalog uploads."""
