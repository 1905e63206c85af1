"""Storage for results and intermediate tables, with crash-safe writes."""
