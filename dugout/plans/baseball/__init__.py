"""The baseball snapshot jobs.

``raw`` declares the five raw tables and extracts them from landed responses;
``curated`` declares the seven curated tables, their contracts and builders;
``curate`` validates them strictly or end to end with quarantine; ``audits``,
``seasons``, ``divisions`` and ``teams`` report on contracts and history;
``models`` imputes missing leagues and locations; ``landing`` wraps the
response and landing jobs.  Every job takes ``(spark, folder)``.
"""
