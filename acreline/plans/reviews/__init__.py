"""Ownership reviews before first sales (TIL) and before drilling (WBCO)."""
