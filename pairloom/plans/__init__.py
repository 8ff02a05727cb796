"""End-to-end jobs that chain the operators and save their results."""
