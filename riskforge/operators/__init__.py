"""DataFrame operators of the scoring pipeline, grouped by stage."""
