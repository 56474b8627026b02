"""souk: marketplace analytics on Spark.

Raw shop exports are cleaned into typed source tables, modelled into a star
schema with feature tables, queried for business reports, used to train and
serve delivery, review and demand models, monitored for drift, and described
in a searchable schema catalog with screened ad hoc SQL. Every job is a
composition of DataFrame operations, so it runs unchanged from a laptop to a
cluster.
"""

__version__ = "0.1.0"
