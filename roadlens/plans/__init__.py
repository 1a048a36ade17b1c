"""End-to-end jobs of the form ``job(spark, root) -> DataFrame`` over a folder of feed tables."""
