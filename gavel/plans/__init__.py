"""End-to-end jobs: read the auction tables from a folder, run, write, return."""
