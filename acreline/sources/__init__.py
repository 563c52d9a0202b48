"""Read source tables and write results and intermediate data."""
