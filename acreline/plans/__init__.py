"""Reports and analyses, with one package per subject area.

In each package the modules define DataFrame transformations, ``queries`` runs them on a data directory, and
``sql`` holds a plain SQL reference implementation of each query for the tests to compare against.
"""
