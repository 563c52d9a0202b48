"""Title analysts, their teams and their productivity."""
