"""Jobs that compose operators into pipelines and write their results to an output folder."""
