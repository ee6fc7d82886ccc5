"""Job entry points: one function per warehouse job or report.

Each takes a session and the folder of raw extract tables (plus optional
parameters) and returns the job's result as a DataFrame.
"""
