"""Models trained on source records, as alternatives to the flat county rates used in reports."""
