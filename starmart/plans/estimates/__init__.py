"""Low-cost approximate queries with known error, based on sketches and sampling."""
