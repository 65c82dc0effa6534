"""Reading folders of files into the fleet's tables, and writing findings.

The jobs work on tables of file text, so the same jobs serve files that land in
a folder: these readers list a folder once with Spark's text source (whole
files, recursive) and take path, modification time and size from the file
metadata. Files of zero bytes produce no row from Spark's text source; jobs that
start from the inventory report such documents as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _whole_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    return (spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).load(folder))


def _relative(path_col, folder: str):
    """File path relative to ``folder``, whatever URI scheme the listing used."""
    name = folder.rstrip("/").split("/")[-1]
    return F.regexp_extract(path_col, rf"(?:^|/){name}/(.*)$", 1)


def read_intent_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Files under ``folder`` (which holds ``yml/``) as ``intent_files`` rows.

    ``path`` is relative to ``folder``; ``landed_at`` is the time of this listing.
    """
    files = _whole_files(spark, folder, glob)
    return files.select(
        _relative(F.col("_metadata.file_path"), folder).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.current_timestamp().alias("landed_at"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").alias("text"),
    )


def read_config_folder(spark: SparkSession, folder: str, network: str, snapshot: str, upload_id: int,
                       glob: str = "*") -> DataFrame:
    """A folder holding ``configs/`` as one upload of a snapshot (``device_configs`` rows)."""
    files = _whole_files(spark, folder, glob)
    return files.select(
        F.lit(network).alias("network"),
        F.lit(snapshot).alias("snapshot"),
        F.lit(upload_id).cast("bigint").alias("upload_id"),
        F.current_timestamp().alias("uploaded_at"),
        _relative(F.col("_metadata.file_path"), folder).alias("path"),
        F.col("value").alias("text"),
    )


def write_findings(findings: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a findings or report table (parquet, json or csv); arrays are kept in parquet and json."""
    findings.write.mode("overwrite").format(fmt).save(path)


_HOST_FIELDS = ("site", "role", "type", "conf_sections")


def _yaml_maps(spark: SparkSession, path: str) -> DataFrame:
    """Each file under ``path`` decoded to a ``map<string, variant>`` (one row per file)."""
    from netweave.functions.yamldoc import decode_yaml, document_json

    files = _whole_files(spark, path, "*")
    decoded = files.select(decode_yaml(F.col("value")).alias("d"))
    return decoded.select(F.try_parse_json(document_json(F.col("d.nodes"))).try_cast("map<string,variant>").alias("m")).filter(
        F.col("m").isNotNull())


def _text(v):
    """A scalar variant as text (numbers and booleans as written); null stays null."""
    return F.try_variant_get(v, "$", "string")


def read_inventory_files(spark: SparkSession, hosts: str, groups: str, defaults: str
                         ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """YAML inventory files → (devices, group_attrs, default_attrs) tables.

    ``hosts`` maps host names to ``hostname``, ``port``, ``platform``, ``groups``
    and ``data`` (``site``, ``role``, ``type``, ``conf_sections`` and free
    attributes); ``groups`` maps group names to ``data``; ``defaults`` holds
    ``data``. Each argument is a file or a folder of files; files decode in
    parallel, and hosts are exploded from each file's map. User names and
    passwords are never selected.
    """
    host_rows = _yaml_maps(spark, hosts).select(F.explode("m").alias("host", "h"))
    h, data = F.col("h"), F.try_variant_get(F.col("h"), "$.data", "map<string,variant>")
    extra = F.map_filter(data, lambda k, _: ~k.isin(*_HOST_FIELDS))
    devices = host_rows.select(
        "host",
        _text(F.try_variant_get(h, "$.hostname", "variant")).alias("mgmt_address"),
        F.try_variant_get(h, "$.port", "int").alias("port"),
        _text(F.try_variant_get(h, "$.platform", "variant")).alias("platform"),
        F.try_variant_get(h, "$.groups", "array<string>").alias("groups"),
        _text(F.element_at(data, F.lit("site"))).alias("site"),
        _text(F.element_at(data, F.lit("role"))).alias("role"),
        _text(F.element_at(data, F.lit("type"))).alias("dev_type"),
        F.try_variant_get(F.element_at(data, F.lit("conf_sections")), "$", "array<string>").alias("conf_sections"),
        F.transform(F.map_entries(extra), lambda e: F.struct(e["key"].alias("key"), _text(e["value"]).alias("value")))
        .alias("attrs"),
    )
    group_rows = _yaml_maps(spark, groups).select(F.explode("m").alias("grp", "g"))
    group_attrs = group_rows.select(
        "grp", F.explode(F.try_variant_get(F.col("g"), "$.data", "map<string,variant>")).alias("key", "v")
    ).select("grp", "key", _text(F.col("v")).alias("value"))
    default_attrs = _yaml_maps(spark, defaults).select(
        F.explode(F.try_variant_get(F.element_at("m", F.lit("data")), "$", "map<string,variant>")).alias("key", "v")
    ).select("key", _text(F.col("v")).alias("value"))
    return devices, group_attrs, default_attrs
