"""DataFrame transformations used to build the reports."""
