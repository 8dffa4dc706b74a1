"""Output sinks for published reports and incrementally updated tables."""
