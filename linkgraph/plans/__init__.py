"""Pipelines and jobs: compositions of operators that read and write tables by location."""
