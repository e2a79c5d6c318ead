"""Output sinks: CSV reports, reporting tables and incrementally updated batch tables."""
