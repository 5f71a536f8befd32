"""vitrine: the data work of a party and stationery shop's point of sale, as Spark jobs.

The shop keeps a product catalog, a customer registry and an append-only sales ledger,
and takes orders through carts. This package turns that work into DataFrame operators
that run over whole tables at once:

* ``sources``   -- raw tables, the shop's ``;`` CSV dialect, versioned table storage.
* ``functions`` -- column expressions: reading loose text, currency and time formats.
* ``operators`` -- DataFrame -> DataFrame transformations (typing, pricing, carts,
  checkout, edits, validation, reporting, analytics, sketches).
* ``plans``     -- jobs that take ``(spark, root)``, read the tables under ``root`` and
  return a result DataFrame, writing versioned tables where the job stores data.
* ``streaming`` -- Structured Streaming jobs over the ledger as an append stream.

``python -m vitrine list`` names every job; ``python -m vitrine run JOB ROOT`` runs one.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
