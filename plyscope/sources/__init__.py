"""I/O for PGN files, Parquet tables, resume checkpoints and shared scratch space."""
