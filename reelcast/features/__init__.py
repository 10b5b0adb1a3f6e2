"""Features of a film that are known before its release."""
