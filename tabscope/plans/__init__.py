"""Ready-made jobs: each reads its input tables from a folder and runs one analysis."""
