"""DataFrame-to-DataFrame transformations of notes and logged days."""
