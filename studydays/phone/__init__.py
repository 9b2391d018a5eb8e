"""Read, validate and summarise the eighteen data streams uploaded by study phones."""
