"""Row-level column expressions for notes, dates and CSV text."""
