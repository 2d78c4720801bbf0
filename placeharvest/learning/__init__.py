"""Models trained on pages, records and manual labels."""
