"""DataFrame-to-DataFrame operators: reports, checks, change feeds, routines."""
