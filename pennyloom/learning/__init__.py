"""Small statistical models. Each is fitted on all rows, stored as a table, and produces deterministic results."""
