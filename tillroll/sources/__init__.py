"""Reading and writing stored tables and the sale topic."""
