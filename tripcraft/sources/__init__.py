"""Reading raw tables and monthly CSV feeds; writing stored results."""
