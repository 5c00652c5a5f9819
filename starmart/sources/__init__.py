"""Raw input readers and the typed views that jobs consume."""
