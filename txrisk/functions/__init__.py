"""Column expressions. They run no job and work on batch and streaming frames alike."""
