"""Column expressions for URLs, anchors, payloads and numbers."""
