"""Landing zone I/O: JSON Lines files with one response per line and one subfolder per feed.

Each line is an object with the request fields (``id_ibge``, ``ano``, ``periodo``; null for the registry),
``load_seq``, the HTTP ``status`` and the ``body``. Files are read as text and then parsed, because
Spark's JSON reader would drop blank lines and lose the raw text of incomplete records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from erario.tables import body_type_ddl, item_type_ddl

REPORT_FEED = "rreo"
REGISTRY_FEED = "entes"

ENVELOPE_FIELDS = {
    "id_ibge": "bigint",
    "ano": "int",
    "periodo": "int",
    "load_seq": "bigint",
    "status": "int",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Skips strings, integers and punctuation, then captures a number with a fraction or an exponent.
_NEXT_FRACTIONAL_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)


def write_response_files(
    responses: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Write responses to a new folder as JSON Lines. Readers infer ``compression`` from the file extension."""
    lines = responses.select(
        *(name for name in ENVELOPE_FIELDS if name in responses.columns), "body"
    )
    lines.write.json(folder, compression=compression)


def write_feed_lines(
    lines: DataFrame, landing_dir: str, feed: str, in_order: bool = False
) -> None:
    """Write one feed's ``raw_line`` values to text files, optionally sorted by ``line_id``."""
    lines = lines.filter(F.col("feed") == feed)
    if in_order:
        lines = lines.orderBy("line_id")
    # Replace LF with CR: JSON treats them alike, but an embedded LF would split the record in the file.
    lines.select(
        F.replace("raw_line", F.lit("\n"), F.lit("\r")).alias("value")
    ).write.text(f"{landing_dir}/{feed}")


def _read_feed_text(
    reader: DataFrameReader | DataStreamReader, landing_dir: str, feed: str
) -> DataFrame:
    path = F.col("_metadata.file_path")
    folder = F.regexp_replace(path, "[^/]*$", "")
    return reader.text(
        f"{landing_dir}/{feed}", lineSep="\n", recursiveFileLookup=True
    ).select(
        F.struct(folder, F.length(path), path, "_metadata.file_block_start").alias(
            "block"
        ),
        F.lit(feed).alias("feed"),
        "_metadata.file_name",
        F.col("value").alias("raw_line"),
    )


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` that sorts in delivery order. Call this directly after reading the lines.

    IDs sort by folder, then by file (``part-9`` before ``part-10``), then by position in the file.
    """
    return lines.withColumn(
        "line_id", F.struct("block", F.monotonically_increasing_id())
    ).drop("block")


def read_lines(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Read a feed's files as rows of ``feed``, ``file_name``, ``raw_line`` and ``line_id``."""
    return with_line_ids(_read_feed_text(spark.read, landing_dir, feed))


def stream_lines(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Read a feed's files as a stream. Apply ``with_line_ids`` to each micro-batch to add ``line_id``."""
    return _read_feed_text(spark.readStream, landing_dir, feed)


def _is_single_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object.

    The parser ignores anything after the first value, so the text is wrapped in an array ending with a
    sentinel. The sentinel is the second element only if the text is complete and has no trailing content.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(', {"end_of_line": true}]'))
    sentinel_flags = F.from_json(
        wrapped, "array<struct<end_of_line: boolean>>", _STRICT_JSON_OPTIONS
    )["end_of_line"]
    return text.rlike(r"\A\s*+\{") & sentinel_flags.eqNullSafe(F.lit([None, True]))


def _parse_response(text: Column, item_fields: tuple[str, ...]) -> Column:
    """Parse a line into its envelope fields and body.

    A single non-object element makes the typed parser return null for the whole array. Lines with null
    items are therefore reparsed element by element, so that only the invalid elements become null.
    """

    def parse_json(body_ddl: str) -> Column:
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in {**ENVELOPE_FIELDS, "body": body_ddl}.items()
        )
        return F.array(F.from_json(text, schema, _STRICT_JSON_OPTIONS))

    def cast_items(response: Column) -> Column:
        items = F.transform(
            response["body"]["items"],
            lambda item: item.try_cast(item_type_ddl(item_fields)),
        )
        return response.withField("body.items", items)

    def reparse_if_items_null(response: Column) -> Column:
        reparsed = F.transform(parse_json("struct<items: array<variant>>"), cast_items)[
            0
        ]
        return F.when(response["body"]["items"].isNull(), reparsed).otherwise(response)

    return F.transform(parse_json(body_type_ddl(item_fields)), reparse_if_items_null)[0]


def parse_lines(lines: DataFrame, item_fields: tuple[str, ...] = ()) -> DataFrame:
    """Parse each line, adding its envelope fields, a ``body`` with the given item fields, and ``problem``.

    ``problem`` is ``blank``, ``corrupt`` (not exactly one complete JSON object), ``incomplete`` (a required
    envelope field is not a JSON integer) or null. Item fields are strings. Fractional numbers are quoted
    before parsing to preserve their exact digits; the parser would otherwise convert them to doubles.
    """
    raw_line = F.col("raw_line")
    text = (
        F.regexp_replace(raw_line, _NEXT_FRACTIONAL_NUMBER_PATTERN, '$1"$2"')
        if item_fields
        else raw_line
    )
    response = F.when(
        _is_single_json_object(raw_line), _parse_response(text, item_fields)
    )
    # explode() ensures each line is parsed once, however many filters and columns use the result.
    parsed = lines.select("*", F.explode(F.array(response)).alias("response"))

    def has_null_field(*names: str) -> Column:
        return F.array_contains(
            F.array(*(F.col(f"response.{name}").isNull() for name in names)), True
        )

    problem = (
        F.when(
            F.col("response").isNull(),
            F.when(F.trim(raw_line) == "", "blank").otherwise("corrupt"),
        )
        .when(has_null_field("load_seq", "status"), "incomplete")
        .when(
            (F.col("feed") == REPORT_FEED)
            & has_null_field("id_ibge", "ano", "periodo"),
            "incomplete",
        )
    )
    return parsed.select(*lines.columns, "response.*", problem.alias("problem"))


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid responses from parsed lines, including duplicate deliveries."""
    return parsed.filter(F.col("problem").isNull()).drop("problem", "raw_line")


def drop_valid_raw_text(parsed: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null for valid lines, since only quarantined lines need it."""
    return parsed.withColumn(
        "raw_line", F.when(F.col("problem").isNotNull(), F.col("raw_line"))
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines in the quarantine table's schema."""
    invalid = parsed.filter(F.col("problem").isNotNull())
    return invalid.select(
        F.col("feed").alias("source"),
        "file_name",
        "raw_line",
        F.col("problem").alias("reason"),
    )
