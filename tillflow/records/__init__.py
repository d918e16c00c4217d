"""Convert messages to typed records: parsing, routing, validation and data quality reporting."""
