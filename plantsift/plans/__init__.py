"""End-to-end jobs that read inputs, write every output and return the result."""
