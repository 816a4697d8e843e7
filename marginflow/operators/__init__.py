"""DataFrame-to-DataFrame operators: cleaned views, de-duplication, finance, marketing,
halo analytics, forecast, product and marketplace reports, audits and data-quality checks.

Each module also lists, in its docstring, how its plans behave at scale. Reference SQL
stating the exact results of the reports lives in ``reference_sql``.
"""
