"""Star schemas built from the master table, their integrity checks, and the standard reports."""
