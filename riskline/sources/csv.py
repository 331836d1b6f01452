"""Delimited text ingest: raw CSV files to typed Parquet tables, any number of files at once.

Files have a header row. Their types are inferred from every value: integers
within 32 bits are ``int`` ('007' reads as 7), within 64 bits ``bigint``,
longer integers ``decimal(n,0)``, other numbers ``double`` (NaN and Infinity
too), dates ``date``, dates with a time ``timestamp``, true/false
``boolean``. Anything else is ``string``: codes such as '12d', hexadecimal numbers,
numbers with spaces around them, dates of which only some have a time, and
columns without values. Short rows are padded with nulls, fields beyond the
header are dropped and empty lines are skipped. Extra reader options pass through.

Inference is one aggregate over all files: each value sets a bit for its kind, and
the bits of a column of a file are joined wherever its rows are. A thousand files take two jobs,
one for the headers and one for the values; storing them takes one more for each
distinct layout. With a declared schema there is a single pass.

Reads use RFC 4180 quoting (a doubled quote inside a quoted field is one
quote) and permissive parsing: under a declared schema a field that is no
value of its type is null and the other fields of the row keep their values.
"""

from __future__ import annotations

import csv
import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from riskline.functions.columns import ref
from riskline.sources.tables import replace_table

#: Full dates only; Spark's own reading also takes '2026-01' and '08:30' for dates and times.
DATES = {"dateFormat": "yyyy-MM-dd",
         "timestampFormat": "yyyy-MM-dd[ ]['T']HH:mm[:ss][.SSSSSS][XXX]"}
RFC4180 = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "enforceSchema": "true"}

#: Folders of ingested tables are named by this partition column.
TABLE_COLUMN = "ingested_table"

_INT, _LONG, _DOUBLE, _DATE, _TIMESTAMP, _BOOLEAN, _TEXT = (1 << bit for bit in range(7))
#: An integer beyond 64 bits sets the bit of its number of digits, counted from here.
_DIGITS = 8
_KIND = f"""CASE
    WHEN {{0}} IS NULL OR {{0}} = '' THEN 0L
    WHEN {{0}} RLIKE '^[+-]?[0-9]+$' THEN CASE
        WHEN try_cast({{0}} AS INT) IS NOT NULL THEN {_INT}L
        WHEN try_cast({{0}} AS BIGINT) IS NOT NULL THEN {_LONG}L
        WHEN length(ltrim('+-0', {{0}})) <= 38 THEN shiftleft(1L, {_DIGITS} + length(ltrim('+-0', {{0}})))
        ELSE {_DOUBLE}L END
    WHEN {{0}} RLIKE '^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Inf|[+-]?Infinity)$'
        THEN {_DOUBLE}L
    WHEN {{0}} RLIKE '^[0-9]{{{{4}}}}-[0-9]{{{{2}}}}-[0-9]{{{{2}}}}$' AND try_cast({{0}} AS DATE) IS NOT NULL
        THEN {_DATE}L
    WHEN {{0}} RLIKE '^[0-9]{{{{4}}}}-[0-9]{{{{2}}}}-[0-9]{{{{2}}}}[ T][0-9]{{{{2}}}}:[0-9]{{{{2}}}}(:[0-9]{{{{2}}}})?([.][0-9]{{{{6}}}})?(Z|[+-][0-9]{{{{2}}}}:[0-9]{{{{2}}}})?$'
        AND try_cast({{0}} AS TIMESTAMP) IS NOT NULL THEN {_TIMESTAMP}L
    WHEN lower({{0}}) IN ('true', 'false') THEN {_BOOLEAN}L
    ELSE {_TEXT}L END"""


def _type_of(kinds: int) -> DataType:
    """The type that holds all values whose kinds are set."""
    digits = kinds >> _DIGITS
    single = {_DATE: DateType(), _TIMESTAMP: TimestampType(), _BOOLEAN: BooleanType()}
    if kinds in single:
        return single[kinds]
    if not kinds or kinds & (_DATE | _TIMESTAMP | _BOOLEAN | _TEXT):
        return StringType()
    if kinds & _DOUBLE:
        return DoubleType()
    if digits:
        return DecimalType(digits.bit_length() - 1, 0)
    return LongType() if kinds & _LONG else IntegerType()


def _options(options: Mapping[str, str]) -> dict:
    return {"header": True, **RFC4180, **DATES, **options}


def _read(spark: SparkSession, files: Mapping[str, str], options: Mapping[str, str],
          schema: StructType | None = None) -> DataFrame:
    """All files as rows of ``schema`` by position, or as lines of text; names the first missing one."""
    reader = spark.read.options(**options)
    paths = list(dict.fromkeys(files.values()))
    try:
        return reader.schema(schema).csv(paths) if schema else reader.text(paths)
    except AnalysisException:
        for path in paths:
            try:
                spark.read.text(path)
            except AnalysisException as error:
                if (error.getCondition() or "") == "PATH_NOT_FOUND" or "does not exist" in str(error):
                    raise FileNotFoundError(f"Missing input file: {path}") from error
        raise


def _named(df: DataFrame, files: Mapping[str, str], column: str) -> DataFrame:
    """``df`` with the name, in ``column``, under which each row's file was given."""
    given: dict[str, list[str]] = {}
    for name, source in files.items():
        # Paths compare without their scheme and host, which Spark adds where they are missing.
        given.setdefault(re.sub("^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", source).rstrip("/"), []).append(name)
    rows = []
    for file in df.inputFiles():
        path = unquote(urlsplit(file).path)
        names = list(files) if len(given) == 1 else None
        while names is None and path:
            names, path = given.get(path), path.rpartition("/")[0]
        rows += [(file, name) for name in names or []]
    lookup = df.sparkSession.createDataFrame(rows, f"input_file string, `{column}` string")
    return df.withColumn("input_file", F.input_file_name()).join(lookup, "input_file").drop("input_file")


def _headers(spark: SparkSession, files: Mapping[str, str], options: Mapping[str, str]) -> dict[str, list[str]]:
    """Column names in the first line of each file; repeated and empty ones get their position."""
    lines = _named(_read(spark, files, options).select(
        "value", F.struct(F.input_file_name(), F.input_file_block_start(),
                          F.monotonically_increasing_id()).alias("place")), files, "file_name")
    first = lines.where(F.trim("value") != "").groupBy("file_name").agg(F.min_by("value", "place"))
    separator = options.get("sep", options.get("delimiter", ","))
    headers = {}
    for name, line in first.collect():
        fields = next(csv.reader([line.rstrip("\r")], delimiter=separator))
        lower = [field.lower() for field in fields]
        headers[name] = [f"_c{i}" if not field else f"{field}{i}" if lower.count(field.lower()) > 1
                         else field for i, field in enumerate(fields)]
    for name, source in files.items():
        if name not in headers:
            raise ValueError(f"No header line in {source}")
    return headers


def _inferred(spark: SparkSession, files: Mapping[str, str],
              options: Mapping[str, str]) -> dict[str, tuple[StructType, int]]:
    """Schema and number of rows of each file."""
    if not files:
        return {}
    headers = _headers(spark, files, options)
    texts = [f"c{i}" for i in range(max(map(len, headers.values())))]
    schema = StructType([StructField(name, StringType()) for name in texts])
    kinds = _named(_read(spark, files, options, schema), files, "file_name").groupBy("file_name").agg(
        F.count("*").alias("rows"), *[F.expr(f"bit_or({_KIND.format(name)})") for name in texts])
    found = {name: (rows, kinds) for name, rows, *kinds in kinds.collect()}
    result = {}
    for name in files:
        rows, kinds = found.get(name, (0, [0] * len(texts)))
        result[name] = StructType([StructField(field, _type_of(kind))
                                   for field, kind in zip(headers[name], kinds)]), rows
    return result


def infer_schemas(spark: SparkSession, files: Mapping[str, str], **options: str) -> dict[str, StructType]:
    """The schema of each file, inferred from all its values; ``files`` maps names to paths."""
    return {name: schema for name, (schema, _) in _inferred(spark, files, _options(options)).items()}


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             **options: str) -> DataFrame:
    """Read delimited text with a header row; a missing path raises ``FileNotFoundError``."""
    return _read(spark, {path: path}, _options(options),
                 schema or infer_schemas(spark, {path: path}, **options)[path])


@dataclass(frozen=True)
class IngestResult:
    name: str
    target: str
    row_count: int
    column_count: int
    schema: StructType


def ingest(spark: SparkSession, name: str, source: str, target: str,
           **options: str) -> IngestResult:
    """Read one file with inferred types and store it as a table, dropping no row."""
    df = scan_csv(spark, source, **options)
    rows = replace_table(df, target, count=True)
    return IngestResult(name, target, rows, len(df.columns), df.schema)


def ingest_all(spark: SparkSession, files: Mapping[str, str], target_root: str,
               **options: str) -> list[IngestResult]:
    """Ingest each file into a table of its own, ``target`` of its result, in the given order.

    Each file is typed on its own, but files of one layout are stored together, as
    partitions below ``target_root``; a rerun replaces them. The first missing file
    raises ``FileNotFoundError`` naming it before anything is stored.
    """
    root, options = target_root.rstrip("/"), _options(options)
    inferred = _inferred(spark, files, options)
    targets = {name: f"{root}/{TABLE_COLUMN}={_table_name(name)}" for name in files}
    layouts: dict[str, list[str]] = {}
    for name, (schema, rows) in inferred.items():
        if rows:
            layouts.setdefault(schema.json(), []).append(name)
        else:  # a partition without rows would not be written
            replace_table(spark.createDataFrame([], schema), targets[name])
    for names in layouts.values():
        chosen = {_table_name(name): files[name] for name in names}
        (_named(_read(spark, chosen, options, inferred[names[0]][0]), chosen, TABLE_COLUMN)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(TABLE_COLUMN).parquet(root))
    filled = [targets[name] for names in layouts.values() for name in names]
    counts = dict(spark.read.schema(f"{TABLE_COLUMN} string").option("basePath", root).parquet(
        *filled).groupBy(TABLE_COLUMN).count().collect()) if filled else {}
    return [IngestResult(name, targets[name], counts.get(_table_name(name), 0), len(schema), schema)
            for name, (schema, _) in inferred.items()]


def _table_name(file_name: str) -> str:
    """The file's name without its ending; names with unusual characters get a digest for them."""
    stem = re.sub("[.]csv$", "", file_name, flags=re.IGNORECASE)
    plain = re.sub("[^A-Za-z0-9_.-]", "_", stem)
    return plain if plain == stem else f"{plain}-{hashlib.sha256(stem.encode()).hexdigest()[:12]}"


def inferred_columns(spark: SparkSession, files: Mapping[str, str], **options: str) -> DataFrame:
    """Per file and header field: ``file_name, position, column_name, data_type``."""
    rows = [(name, i, field.name, field.dataType.simpleString())
            for name, schema in infer_schemas(spark, files, **options).items()
            for i, field in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "file_name string, position int, column_name string, data_type string")


def scan_declared(spark: SparkSession, files: Mapping[str, str], schema: StructType,
                  **options: str) -> DataFrame:
    """Read every file with ``schema`` by position, plus ``file_name``, in one pass over all.

    The header line is skipped, not checked, so a header spelled with a
    leading space does not matter.
    """
    if not files:
        fields = [StructField("file_name", StringType(), False), *schema.fields]
        return spark.createDataFrame([], StructType(fields))
    rows = _named(_read(spark, files, _options(options), schema), files, "file_name")
    return rows.select("file_name", *[ref(field.name) for field in schema.fields])


# Declared layout of incoming transaction files, in header order. Training
# files carry the label after the id; scoring files do not.
_FEED_FIELDS = [
    ("transaction_id", LongType()),
    ("is_fraud", IntegerType()),
    ("transaction_dt", LongType()),
    ("transaction_amt", DoubleType()),
    ("product_cd", StringType()),
    ("card1", IntegerType()),
    ("card4", StringType()),
    ("addr1", IntegerType()),
    ("p_emaildomain", StringType()),
    ("m1", StringType()),
    ("store_code", IntegerType()),
    ("acct_ref", LongType()),
    ("trace_no", DecimalType(24, 0)),
    ("legacy_flag", StringType()),
    ("memo", StringType()),
]
FEED_TRAIN_SCHEMA = StructType([StructField(n, t, True) for n, t in _FEED_FIELDS])
FEED_SCORE_SCHEMA = StructType(
    [StructField(n, t, True) for n, t in _FEED_FIELDS if n != "is_fraud"])
FEED_OUTPUT_SCHEMA = FEED_TRAIN_SCHEMA


def feed_kind(file_name: str) -> str:
    """'train' for files ending in ``_train.csv`` (labelled), else 'score'."""
    return "train" if file_name.endswith("_train.csv") else "score"


def ingest_feeds(spark: SparkSession, files: Mapping[str, str], target_root: str,
                 **options: str) -> DataFrame:
    """Ingest transaction files with the declared feed schema, one stored table per kind.

    Training files go to ``<target_root>/train``, scoring files to
    ``<target_root>/score``; every non-empty data line becomes a row, with
    ``file_name``. Returns both tables as one, scoring rows with a null
    label, in the declared column order.
    """
    out_columns = ["file_name", *[f.name for f in FEED_OUTPUT_SCHEMA.fields]]
    stored = []
    for kind, schema in (("train", FEED_TRAIN_SCHEMA), ("score", FEED_SCORE_SCHEMA)):
        chosen = {n: p for n, p in files.items() if feed_kind(n) == kind}
        if not chosen:
            continue
        df = scan_declared(spark, chosen, schema, **options)
        if "is_fraud" not in df.columns:
            df = df.withColumn("is_fraud", F.lit(None).cast(IntegerType()))
        target = f"{target_root.rstrip('/')}/{kind}"
        replace_table(df.select(*out_columns), target)
        stored.append(spark.read.parquet(target))
    if not stored:
        fields = [StructField("file_name", StringType(), False), *FEED_OUTPUT_SCHEMA.fields]
        return spark.createDataFrame([], StructType(fields))
    out = stored[0]
    for part in stored[1:]:
        out = out.unionByName(part)
    return out
