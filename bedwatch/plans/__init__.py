"""Jobs: read landed tables, transform, write durable outputs, return what they wrote."""
