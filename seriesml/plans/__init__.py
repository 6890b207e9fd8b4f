"""End-to-end jobs that each take an input and write their results to an output directory."""
