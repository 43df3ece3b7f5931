"""Jobs that create, validate and restore Avro backups, and query their history."""
