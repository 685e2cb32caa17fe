"""End-to-end jobs over a folder of load-test tables."""
