"""Column helpers and the latest-row merge shared by all operators."""
