"""Delimited-text sources: the posts dump as headed CSV with a declared schema."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.files import staged

# The 22 fields of a post record, in dump order, with their types.
POSTS_SCHEMA = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("AcceptedAnswerId", T.LongType()),
    T.StructField("AnswerCount", T.IntegerType()),
    T.StructField("Body", T.StringType()),
    T.StructField("ClosedDate", T.TimestampType()),
    T.StructField("CommentCount", T.IntegerType()),
    T.StructField("CommunityOwnedDate", T.TimestampType()),
    T.StructField("ContentLicense", T.StringType()),
    T.StructField("CreationDate", T.TimestampType()),
    T.StructField("FavoriteCount", T.IntegerType()),
    T.StructField("LastActivityDate", T.TimestampType()),
    T.StructField("LastEditDate", T.TimestampType()),
    T.StructField("LastEditorDisplayName", T.StringType()),
    T.StructField("LastEditorUserId", T.LongType()),
    T.StructField("OwnerDisplayName", T.StringType()),
    T.StructField("OwnerUserId", T.LongType()),
    T.StructField("ParentId", T.LongType()),
    T.StructField("PostTypeId", T.IntegerType()),
    T.StructField("Score", T.IntegerType()),
    T.StructField("Tags", T.StringType()),
    T.StructField("Title", T.StringType()),
    T.StructField("ViewCount", T.IntegerType()),
])

# The 15 fields of a user record.
USERS_SCHEMA = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("AccountId", T.LongType()),
    T.StructField("Reputation", T.IntegerType()),
    T.StructField("CreationDate", T.TimestampType()),
    T.StructField("DisplayName", T.StringType()),
    T.StructField("EmailHash", T.StringType()),
    T.StructField("LastAccessDate", T.TimestampType()),
    T.StructField("WebsiteUrl", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("AboutMe", T.StringType()),
    T.StructField("Views", T.IntegerType()),
    T.StructField("UpVotes", T.IntegerType()),
    T.StructField("DownVotes", T.IntegerType()),
    T.StructField("ProfileImageUrl", T.StringType()),
])

# Timestamp text layout used when posts are written to and read from CSV.
CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_CORRUPT = "_corrupt_record"

# Stand-in for a quoted empty field while reading, so it stays apart from a null (an empty field).
_EMPTY = "\u0001"


def csv_options(header: bool = True) -> dict[str, str]:
    """Quoting with double quotes (doubled inside fields) and microsecond timestamps.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    return {"header": str(header).lower(), "quote": '"', "escape": '"', "multiLine": "true",
            "timestampFormat": CSV_TIMESTAMP, "timestampNTZFormat": CSV_TIMESTAMP, "nullValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_posts_csv(posts: DataFrame, path: str) -> str:
    """Write posts as headed CSV in dump field order."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in POSTS_SCHEMA.fields]
    posts.select(*cols).write.mode("errorifexists").options(**csv_options()).csv(path)
    return path


def read_forum_csv(spark: SparkSession, path: str, schema: T.StructType = POSTS_SCHEMA,
                   key_fields: tuple[str, ...] = ("Id", "PostTypeId")) -> DataFrame:
    """Read headed CSV with a declared schema; malformed lines are dropped.

    A line is kept when it has exactly the schema's field count, every typed
    field parses and the key fields are present.  Quoted commas, doubled
    quotes and newlines stay inside their field; empty fields are null.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    raw = (spark.read.schema(with_corrupt).options(**csv_options()).option("emptyValue", _EMPTY)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _CORRUPT)
           .option("enforceSchema", "true").csv(path))
    ok = F.col(_CORRUPT).isNull()
    for k in key_fields:
        ok = ok & F.col(k).isNotNull()
    cols = [F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    return raw.where(ok).select(*cols)


def column_name(header: str) -> str:
    """``F.Undergrad`` to ``f_undergrad``, ``S.F.Ratio`` to ``sf_ratio``: initials in a row stay together."""
    joined = re.sub(r"(?<![A-Za-z])([A-Za-z])\.(?=[A-Za-z]\.)", r"\1", header)
    return re.sub(r"[^0-9a-z]+", "_", joined.lower()).strip("_")


def read_feature_csv(spark: SparkSession, path: str, id_col: str = "id") -> DataFrame:
    """A headed feature table whose unnamed first column names the rows.

    Types are found from the data, whole numbers as 64-bit ones; the names stay
    text even if all of them look like numbers.  Columns get lower-case names
    without dots.
    """
    options = csv_options()
    found = spark.read.options(**options).option("inferSchema", "true").csv(path).schema
    fields = [T.StructField(id_col, T.StringType())]
    for f in found.fields[1:]:
        fields.append(T.StructField(column_name(f.name), T.LongType() if f.dataType == T.IntegerType() else f.dataType))
    return spark.read.options(**options).schema(T.StructType(fields)).csv(path)


@dataclass(frozen=True)
class RecordKind:
    """What a line of one kind holds: its fields in order, and those that must be whole numbers."""

    schema: T.StructType
    numbers: tuple[str, ...] = ("Id",)


_LINE_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "columnNameOfCorruptRecord": _CORRUPT}


def _as_text(names: list[str]) -> str:
    return ", ".join(f"`{name}` string" for name in names)


def split_records(spark: SparkSession, path: str, kinds: dict[str, RecordKind], sep: str = "|") -> tuple[dict[str, DataFrame], DataFrame]:
    """Sort the lines of mixed text files by the record kind before ``sep``.

    Returns one typed table per kind, and the lines that fit none with the
    ``reason``: an unknown kind, a wrong number of fields, or text where a whole
    number must stand.  Header lines are skipped.  The files are read once; the
    sorted lines are written, so each table reads only its own.
    """
    lines = spark.read.text(path)
    kind = F.when(F.col("value").contains(sep), F.substring_index("value", sep, 1))
    body = F.expr(f"substring(value, length(substring_index(value, '{sep}', 1)) + {len(sep) + 1})")
    lines = lines.select("value", kind.alias("kind"), body.alias("body"))
    reason, header = F.lit("unknown kind"), F.lit(False)
    for name, k in kinds.items():
        names = k.schema.names
        parsed = F.from_csv("body", _as_text([*names, _CORRUPT]), _LINE_OPTIONS)
        fault = F.when(parsed[_CORRUPT].isNotNull() | parsed.isNull(), "wrong number of fields")
        for number in k.numbers:
            fault = fault.when(parsed[number].try_cast("bigint").isNull(), f"{number} is not a whole number")
        mine = F.coalesce(F.col("kind") == name, F.lit(False))
        reason = F.when(mine, fault).otherwise(reason)
        header = header | (mine & (F.col("body") == ",".join(names)))
    sorted_lines = staged(lines.where(~header).withColumn("reason", reason), "sorted_lines")
    tables = {}
    for name, k in kinds.items():
        parsed = sorted_lines.where((F.col("kind") == name) & F.col("reason").isNull()).select(F.from_csv("body", _as_text(k.schema.names), _LINE_OPTIONS).alias("r"))
        tables[name] = parsed.select(*[F.col(f"r.{f.name}").try_cast(f.dataType).alias(f.name) for f in k.schema.fields])
    return tables, sorted_lines.where("reason is not null").select(F.col("value").alias("line"), "reason")
