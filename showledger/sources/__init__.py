"""Sources and sinks: raw inputs, landing files, stored tables and report sheets."""
