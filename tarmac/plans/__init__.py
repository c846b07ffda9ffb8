"""Domain jobs: current rows, staging, the star, reports, checks and models."""
