"""Whole jobs: extract to bronze, bronze to silver, silver to gold, and the
query functions that run them over a folder of tables (see ``jobs``)."""
