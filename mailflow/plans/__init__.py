"""Runnable jobs: each reads the tables from a folder, runs one pipeline step
or report, and returns its result as a DataFrame. Run parameters (the run
time ``now``, report settings, output folders) are keyword arguments."""
