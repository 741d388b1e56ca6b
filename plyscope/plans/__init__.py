"""End-to-end batch jobs that take paths, run the operators and write the results. All are safe to rerun."""
