"""Structured Streaming jobs that keep warehouse tables up to date.

By default a job processes all available data and stops. Rerunning it on the same warehouse resumes where it
left off. With ``poll_seconds`` it polls its source continuously until stopped.
"""
