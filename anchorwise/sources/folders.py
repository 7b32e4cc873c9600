"""Raw data delivered as one folder per participant, with CSV data for each modality.

``<root>/par_<participant>/<modality>.csv`` holds one or more CSV files with a header.  Every
record is one line, so that large files can be read in parts: within text a backslash, line
feed and carriage return are written as two characters, as in ``\\\\n``, and null is ``\\\\N``.
Lists are JSON.  Characters of a participant id that folder names can't have are ``%XX``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anchorwise.functions.expressions import nan_to_null_all
from anchorwise.session import new_work_dir
from anchorwise.sources.tables import MODALITIES, SCHEMAS, table_path, write_table

PREFIX = "par_"
NULL = "\\N"
CSV = {"header": True, "nullValue": NULL, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxCharsPerColumn": -1,
       "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"}
ESCAPES = {"\n": "\\n", "\r": "\\r"}


def _to_line(column: str) -> Column:
    text = F.replace(F.col(column), F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda c, e: F.replace(c, F.lit(e[0]), F.lit(e[1])), ESCAPES.items(), text)


def _from_line(column: str) -> Column:
    """Backslashes come in pairs from the left, so what stands between pairs has single ones only."""
    between = F.split(F.col(column), r"\\\\", -1)
    plain = F.transform(between, lambda part: reduce(lambda c, e: F.replace(c, F.lit(e[1]), F.lit(e[0])), ESCAPES.items(), part))
    return F.array_join(plain, "\\")


def _is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


def _is_list(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.ArrayType)


def export_folders(tables: dict[str, DataFrame], root: str, *, entity: str = "participant_id") -> None:
    """Write each modality's rows into the folders of their participants; rows without one are left out.

    Spark writes a folder for each participant and modality, which is then given its final name.
    A participant's rows are brought together first, so there are few files, and all modalities
    are written at the same time.
    """
    spark = next(iter(tables.values())).sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    top = path(root)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def export(name: str) -> None:
        rows = nan_to_null_all(tables[name].where(F.col(entity).isNotNull()))
        columns = [_to_line(f.name).alias(f.name) if _is_text(f) else F.to_json(f.name).alias(f.name) if _is_list(f) else F.col(f.name)
                   for f in rows.schema if f.name != entity]
        staging = new_work_dir(spark, f"folders-{name}")
        (rows.select(F.concat(F.lit(PREFIX), F.col(entity)).alias("folder"), *columns).hint("rebalance", F.col("folder"))
         .write.options(**CSV).partitionBy("folder").csv(staging))
        for found in fs.listStatus(path(staging)):
            written = found.getPath()
            folder = written.getName()
            if folder.startswith("folder="):
                own = path(top, folder.removeprefix("folder="))
                fs.mkdirs(own)
                fs.rename(written, path(own, f"{name}.csv"))

    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(export, tables))


def read_entity_folders(spark: SparkSession, root: str, modality: str, *, schema: T.StructType | None = None,
                        entity: str = "participant_id") -> DataFrame | None:
    """One modality from all participants' folders, or nothing if no folder has it.

    Every value comes back as it was written, and the participant from the folder's name.
    """
    schema = schema or SCHEMAS[modality]
    stored = T.StructType([T.StructField(f.name, T.StringType() if _is_list(f) else f.dataType) for f in schema if f.name != entity])
    try:
        rows = spark.read.schema(stored).options(**CSV).csv(f"{root.rstrip('/')}/{PREFIX}*/{modality}.csv")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    def plain(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    folder = F.regexp_extract("_metadata.file_path", rf"/{PREFIX}([^/]*)/{modality}\.csv/[^/]*$", 1)
    owner = plain(plain(folder))  # the path of a file is escaped once more
    made = {f.name: _from_line(f.name) if _is_text(f) else F.from_json(f.name, f.dataType) if _is_list(f) else F.col(f.name) for f in schema if f.name != entity}
    return rows.select(*[(owner if f.name == entity else made[f.name]).alias(f.name) for f in schema])


def load_participant_folders(spark: SparkSession, root: str, out_root: str, *, entity: str = "participant_id") -> DataFrame:
    """Read all participants' folders and write one table per modality under ``out_root``.

    Folders without the prefix are ignored; if there is none with it, that is an error.  Returns,
    for each participant and modality with rows, the records read and how many are distinct.
    """
    found = {m: rows for m in MODALITIES if (rows := read_entity_folders(spark, root, m)) is not None}
    if not found:
        raise FileNotFoundError(f"no participant folder {PREFIX}* with data under {root}")
    counts = []
    for name, rows in found.items():
        write_table(rows, table_path(out_root, name))
        copies = spark.read.schema(rows.schema).parquet(table_path(out_root, name)).groupBy(*rows.columns).agg(F.count("*").alias("copies"))
        counts.append(copies.groupBy(entity).agg(F.sum("copies").alias("records"), F.count("*").alias("distinct_records")).select(
            entity, F.lit(name).alias("modality"), "records", "distinct_records"))
    return reduce(DataFrame.unionByName, counts)
