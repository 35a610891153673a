"""Output sinks: crash-safe tables, and leases that prevent concurrent runs."""
