"""Report on staging files left behind by failed loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, octet_length

from feedmill.operators.price_files import filter_staging_objects
from feedmill.sources.staging import PRICE_FILE


def staging_buckets(objects: DataFrame) -> DataFrame:
    """Summarize each staging bucket and flag the one that a first-match upload would select."""
    staged_objects = filter_staging_objects(objects)
    first_bucket_name = staged_objects.agg(F.min("bucket_name")).scalar()
    return (
        staged_objects.groupBy("bucket_name")
        .agg(
            count("*").alias("object_count"),
            F.sum(octet_length("body")).alias("total_bytes"),
            F.max("updated_at").alias("last_updated"),
            bool_or(col("object_name") == PRICE_FILE).alias("has_price_file"),
        )
        .withColumn("is_first", col("bucket_name") == first_bucket_name)
    )
