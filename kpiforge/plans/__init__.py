"""End-to-end jobs: read inputs, run the operators, write the outputs."""
