"""Job and report entry points. Each takes a session and a source folder and returns a DataFrame.

Jobs that write output also take a `target` folder. Each output is published there as a new
release (see `sources.folders.Releases`); without a target it is written to a scratch folder.
"""
