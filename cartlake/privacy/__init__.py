"""Data subject rights and masking key management."""
