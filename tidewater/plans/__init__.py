"""End-to-end jobs ``(spark, root) -> DataFrame`` over the landed tables in ``root``."""
