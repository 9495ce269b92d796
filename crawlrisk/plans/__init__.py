"""End-to-end batch jobs. Each reads its inputs, writes to an output location, and is safe to rerun."""
