"""Output sinks: table storage, write policies and exports."""
