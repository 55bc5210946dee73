"""Column expressions: times, names, JSON and CSV text. None of them starts a job."""
