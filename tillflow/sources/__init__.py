"""Input sources: schema definitions, landed files and Kafka topics."""
