"""Column-level building blocks: parsing, entity extraction, formats, messages and words."""
