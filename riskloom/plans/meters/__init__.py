"""Household electricity meter data: cleaning, consumption profiling and forecasting.

Raw rows per meter are unbounded, so their grouping keys always include time. Windows partitioned
only by meter run on hourly or daily rows, which are limited to 8,784 per meter per year.
"""
