"""DataFrame-to-DataFrame operators over trips; none of them triggers a job on its own
unless its docstring says so."""
