"""Column expressions shared by the jobs: tags, counters, times and payload checks."""
