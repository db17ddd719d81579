"""Jobs composed from operators, with their output tables and persisted state."""
