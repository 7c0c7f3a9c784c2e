"""DataFrame-to-DataFrame operators. They do not handle storage paths or publish output.

Unless documented otherwise, an operator expects typed tables (see `staging.typed`): strings are
trimmed, blanks are null and numbers are finite doubles.
"""
