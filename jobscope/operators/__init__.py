"""DataFrame-to-DataFrame building blocks of the reports and analytics.

All matching is within a server: every join, group and window key includes
``server``. None of the operators collects data to the driver or uses a Python
UDF unless its docstring says why.
"""
