"""End-to-end jobs that compose the operators, persist results and resume after interruption."""
