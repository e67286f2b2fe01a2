"""End-to-end jobs: read the tables from a folder, run the operators, store results."""
