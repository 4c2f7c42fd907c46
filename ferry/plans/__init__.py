"""End-to-end jobs that chain operators into one copy, replay or cutover."""
