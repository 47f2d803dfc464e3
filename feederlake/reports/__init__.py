"""Planning reports over the circuit and project tables."""
