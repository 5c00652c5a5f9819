"""Text preprocessing for language model training, from raw crawl data to token ids.

This subpackage is independent of the warehouse. It reuses the library's storage and join helpers, and nothing
else in the library imports it.
"""
