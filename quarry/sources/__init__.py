"""Loading tables, reading text formats and writing results."""
