"""End-to-end batch jobs that persist their state in directories."""
