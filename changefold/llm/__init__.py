"""Text operators for preparing training data: filtering, deduplication, redaction, scoring and token output."""
