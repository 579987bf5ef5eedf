"""Column expressions shared by the jobs: text matching, time handling, URL and JSON decoding."""
