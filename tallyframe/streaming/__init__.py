"""Analyses kept up to date with Structured Streaming while input files arrive; progress lives
in each query's checkpoint folder so restarts neither lose nor recount input."""
