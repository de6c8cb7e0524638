"""The nine raw marketplace exports: registry, declared schemas and readers.

Each export is one table per name in a source folder, as Parquet (the default)
or as CSV with a header.  Exports delivered under other names, or in several
parts, are found by a mapping from table name to files.  Columns are bound by
name and cast to the declared type; extra columns are ignored and a missing
column, file or table is an error.
Times stay text here: :func:`ordermart.operators.star.typed_orders` and
:func:`~ordermart.operators.star.typed_reviews` parse them.

Reading is lazy: a :class:`RawSource` opens a table only when an operator
asks for it, so a query that needs two exports never lists the other seven.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns and Spark types of every raw export, in export order.
RAW_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "raw_orders": (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "string"),
        ("order_approved_at", "string"),
        ("order_delivered_carrier_date", "string"),
        ("order_delivered_customer_date", "string"),
        ("order_estimated_delivery_date", "string"),
    ),
    "raw_order_items": (
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "string"),
        ("price", "double"),
        ("freight_value", "double"),
    ),
    "raw_order_payments": (
        ("order_id", "string"),
        ("payment_sequential", "int"),
        ("payment_type", "string"),
        ("payment_installments", "int"),
        ("payment_value", "double"),
        ("src_line", "bigint"),
    ),
    "raw_order_reviews": (
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "int"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "string"),
        ("review_answer_timestamp", "string"),
    ),
    "raw_customers": (
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "int"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ),
    "raw_products": (
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_weight_g", "double"),
        ("product_length_cm", "double"),
        ("product_height_cm", "double"),
        ("product_width_cm", "double"),
    ),
    "raw_sellers": (
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "int"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ),
    "raw_geolocation": (
        ("geolocation_zip_code_prefix", "int"),
        ("geolocation_lat", "double"),
        ("geolocation_lng", "double"),
        ("geolocation_city", "string"),
        ("geolocation_state", "string"),
        ("src_line", "bigint"),
    ),
    "raw_category_translation": (
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The feed of order records sent after the order export: whole records, the last one counts.
ORDER_UPDATES = "raw_order_updates"
_SCHEMAS = {**RAW_SCHEMAS, ORDER_UPDATES: (*RAW_SCHEMAS["raw_orders"], ("src_line", "bigint"))}

# Time columns held as text in the exports, per table.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_orders": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "raw_order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

# Text that a CSV export writes for a missing value.
CSV_MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")

# Tables whose file order matters ("first" values); CSV exports without a
# src_line column get one from the part's place in the export and the record's
# place in the part.
_ORDERED = ("raw_order_payments", "raw_geolocation", ORDER_UPDATES)

# Low bits of a generated src_line, and of Spark's generated ids: the row within a task.
_ROW_BITS = 33

# Files of an export: one path or several, in export order, each a file or a folder of part files.
Files = str | Sequence[str]


class RawTableError(ValueError):
    """An unknown raw table name, or an export without its file or a declared column."""


def _bind(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns by name, cast to the declared types where they differ."""
    declared = _SCHEMAS[name]
    present = dict(df.dtypes)
    missing = [c for c, _ in declared if c not in present]
    if missing:
        raise RawTableError(f"{name} lacks required column(s): {', '.join(missing)}")
    if all(present[c] == t for c, t in declared):
        return df.select(*[c for c, _ in declared])
    return df.select(*[c if present[c] == t else F.col(c).cast(t).alias(c) for c, t in declared])


def _in_file_order(df: DataFrame, paths: list[str]) -> DataFrame:
    """Add ``src_line``, ascending by part and then by record, whatever order Spark reads the files in.

    Parts follow the order of ``paths``, and those of one folder their names.  A
    multi-line CSV file is read by one task from start to end, so the row number
    within the task ascends in it.  The list of files is broadcast.
    """
    spark = df.sparkSession
    parts = [f for path in paths for f in sorted(spark.read.text(path).inputFiles())]
    order = spark.createDataFrame([(f.replace("file:///", "file:/", 1), i) for i, f in enumerate(parts)], "_file string, _part bigint")
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), row.alias("_row")).join(F.broadcast(order), "_file")
    return placed.withColumn("src_line", F.shiftleft("_part", _ROW_BITS) + F.col("_row")).drop("_file", "_part", "_row")


def read_raw_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    fmt: str = "parquet",
    line_sep: str | None = None,
    multi_line: bool = True,
    files: Files | None = None,
) -> DataFrame:
    """Read one raw export by name, bound to its declared schema.

    ``fmt`` is ``"parquet"`` (``<source_dir>/<name>.parquet``) or ``"csv"``
    (``<source_dir>/<name>.csv``, header row, quoted fields may hold commas,
    doubled quotes and line breaks).  In CSV every missing-value token
    (:data:`CSV_MISSING_TOKENS`) becomes NULL before typing; text that is not
    a number in a numeric column fails the cast instead of silently changing
    the column's type.

    ``files`` names the export's file or files below ``source_dir`` when they are
    not called after the table.  Several parts are read in the given order, and
    all must have the same header.

    ``line_sep`` names the CSV record separator (CR LF or LF).  Given, quoted
    text is kept byte for byte; left out, separators are detected per file
    and a CR LF inside a quoted field is read as LF.

    ``multi_line`` lets quoted fields span lines, which makes every CSV file
    one task; an export known to hold one record per line can turn it off so
    large files are split across tasks (it then needs its own ``src_line``
    column where file order matters).
    """
    if name not in _SCHEMAS:
        raise RawTableError(f"unknown raw table {name!r}; expected one of {', '.join(_SCHEMAS)}")
    if fmt not in ("parquet", "csv"):
        raise RawTableError(f"unsupported export format {fmt!r}; use 'parquet' or 'csv'")
    files = [f"{name}.{fmt}"] if files is None else [files] if isinstance(files, str) else list(files)
    paths = [f"{source_dir.rstrip('/')}/{f}" for f in files]
    try:
        if fmt == "parquet":
            return _bind(spark.read.parquet(*paths), name)
        reader = spark.read.options(
            header=True, multiLine=multi_line, escape='"', inferSchema=False, encoding="UTF-8", enforceSchema=False
        )
        if line_sep:
            reader = reader.option("lineSep", line_sep)
        df = reader.csv(paths)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise RawTableError(f"{name} has no file {' or '.join(paths)}") from error
        raise
    if name in _ORDERED and "src_line" not in df.columns:
        if not multi_line:
            raise RawTableError(f"{name} needs a src_line column when read with multi_line=False")
        df = _in_file_order(df, paths)
    df = df.select(
        *[
            F.when(F.col(c).isin(list(CSV_MISSING_TOKENS)), F.lit(None)).otherwise(F.col(c)).alias(c)
            if c != "src_line"
            else F.col(c)
            for c in df.columns
        ]
    )
    return _bind(df, name)


class RawSource(Mapping[str, DataFrame]):
    """The nine raw exports of one folder, opened on first use.

    Behaves as a read-only mapping from table name to bound DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        fmt: str = "parquet",
        line_sep: str | None = None,
        files: Mapping[str, Files] | None = None,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.line_sep = line_sep
        self.files = files or {}
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_raw_table(
                self.spark, self.source_dir, name, self.fmt, self.line_sep, files=self.files.get(name)
            )
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)


def read_raw_tables(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "parquet",
    line_sep: str | None = None,
    files: Mapping[str, Files] | None = None,
) -> RawSource:
    """All nine exports of ``source_dir`` as a lazily opened mapping.

    ``files`` maps table names to file names; a table that it leaves out is read
    from ``<name>.<fmt>``.
    """
    unknown = set(files or ()) - set(RAW_TABLES)
    if unknown:
        raise RawTableError(f"unknown raw table(s): {', '.join(sorted(unknown))}")
    return RawSource(spark, source_dir, fmt, line_sep, files)
