"""Jobs that read from storage, apply the operators and write the results."""
