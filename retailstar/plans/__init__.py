"""The jobs: one function per report or pipeline step, each taking a session
and the folder holding the feed tables and returning a DataFrame."""
