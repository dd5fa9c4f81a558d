"""Restartable batch jobs that take paths, call the operators and persist the results."""
