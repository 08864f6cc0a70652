"""End-to-end jobs over a data folder, and the monthly publishing run."""
