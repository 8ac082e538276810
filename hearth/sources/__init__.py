"""Reading topics and tables, decoding their JSON, and writing keyed messages."""
