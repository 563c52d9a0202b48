"""Mineral tracts and their ownership rights."""
