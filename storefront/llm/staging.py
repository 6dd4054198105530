"""Cut points that survive the loss of executors."""

from pyspark.sql import DataFrame

from storefront.session import work_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder of ``spark.checkpoint.dir``."""
    work_dir(df.sparkSession)
    return df.checkpoint()
