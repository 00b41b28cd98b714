"""sieveline: quality-gated batch analytics on Spark DataFrames.

Data arrives as typed tables (or CSV drops), is annotated by declared row
rules and dataset checks, passes a publication gate, and is modelled into
a product dimension, two facts and a user aggregate whose reconciliations
and audits are DataFrames as well.  Every operator takes column names and
DataFrames as arguments; the grocery-ordering model in ``sieveline.plans``
is one configuration of them.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
