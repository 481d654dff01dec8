"""kiln: a Spark-native layered sales warehouse.

Raw CRM and ERP feeds are loaded into typed bronze tables, cleaned into silver
tables and published as a gold star schema (customer and product dimensions and
a sales fact), with data-quality audits logged at every layer. Every step is a
DataFrame transformation made of built-in Spark expressions, so the same code
runs on a laptop or a cluster.

Subpackages:

- ``functions``: Column-level cleansing rules (decoders, repairs, keys).
- ``operators``: reusable DataFrame operators (deduplication, validity
  history, sized joins, profiling, data-quality checks).
- ``sources``: feed readers (Parquet tables, CSV files) and warehouse storage.
- ``plans``: the silver and gold table builds, reports and layer jobs.
- ``streaming``: incremental ingestion of delivered sales files.
"""

__all__ = ["specs"]
