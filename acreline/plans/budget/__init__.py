"""The title budget and the analyses built on it."""
