"""Payload schemas from sample documents.

The landing jobs do not hard-code the payload schema: they infer it from a sample document,
the way ``spark.read.option("multiLine", True).json(sample).schema`` would.  Inference sorts
member names, types integers as ``bigint`` and nulls as ``string``, so a sample amount written
without a fraction yields ``bigint`` and fractional amounts parsed with it become null.  That
consequence is kept on purpose; pass an explicit schema to avoid it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from eventide.session import work_root

PURCHASE_SAMPLE = "purchase_sample.json"
VIEW_SAMPLE = "view_sample.json"


def sample_schema(samples: DataFrame, file_name: str) -> StructType:
    """The schema Spark infers from the sample document named ``file_name``.

    ``samples`` has columns ``file_name`` and ``doc`` (the whole document text).  Only that one
    document is brought to the driver; it is configuration, not data.
    """
    docs = samples.filter(F.col("file_name") == file_name).select("doc").limit(2).collect()
    if len(docs) != 1:
        raise ValueError(f"expected exactly one sample document named {file_name!r}, found {len(docs)}")
    spark = samples.sparkSession
    ddl = spark.range(1).select(F.schema_of_json(F.lit(docs[0].doc))).first()[0]
    return _parse_datatype_string(ddl)


def sample_schema_from_table(spark: SparkSession, path: str, file_name: str) -> StructType:
    return sample_schema(spark.read.parquet(path), file_name)


def _leaf_type(variant_type: F.Column) -> F.Column:
    """Spark JSON inference type name for a scalar variant type name."""
    t = F.upper(variant_type)
    return (F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("bigint"))
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("double"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("ARRAY"), F.lower(t))
            .otherwise(F.lit("string")))


def leaf_fields(samples: DataFrame) -> DataFrame:
    """One row per leaf field of each sample document: file_name, field_path, spark_type, position.

    Runs distributed: each document is parsed to a variant and its objects are expanded one
    nesting level per step, so any number of documents of any size and depth can be described.
    ``position`` is the 1-based place of the field among its siblings in code-point order of
    their names, which is the order inference gives them.
    """
    spark = samples.sparkSession
    level = samples.select(
        "file_name", F.lit(None).cast("string").alias("parent"), F.parse_json("doc").alias("v"))
    leaves: DataFrame | None = None
    work_root(spark)
    while True:
        level.createOrReplaceTempView("_eventide_level")
        kids = spark.sql(
            "SELECT l.file_name, l.parent, e.key, e.value "
            "FROM _eventide_level l, LATERAL variant_explode(l.v) AS e")
        kids = kids.withColumns({
            "field_path": F.when(F.col("parent").isNull(), F.col("key"))
                           .otherwise(F.concat_ws(".", "parent", "key")),
            "vtype": F.schema_of_variant("value"),
        })
        kids = kids.withColumn("position", F.row_number().over(_sibling_window()).cast("int"))
        kids = kids.checkpoint()  # deep documents would else be expanded anew at every level
        is_obj = F.col("vtype").startswith("OBJECT")
        found = kids.filter(~is_obj).select(
            "file_name", "field_path", _leaf_type(F.col("vtype")).alias("spark_type"), "position")
        leaves = found if leaves is None else leaves.unionByName(found)
        level = kids.filter(is_obj).select("file_name", F.col("field_path").alias("parent"), F.col("value").alias("v"))
        if level.isEmpty():
            break
    return leaves


def _sibling_window():
    from pyspark.sql import Window
    return Window.partitionBy("file_name", "parent").orderBy(F.col("key").asc())
