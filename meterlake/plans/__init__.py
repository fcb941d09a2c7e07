"""Composed jobs: the bronze, silver and gold stages and the daily run."""
