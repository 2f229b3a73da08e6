"""Flat JSON objects spread over lines: framing, parsing and key:value lines.

Input is a table of text lines ``file_name, line_no, line``. Per file, the
lines in ``line_no`` order hold flat JSON objects (no nesting, no braces
inside strings) laid out pretty-printed one after another, inside an array,
or one per line. A record is the text from a ``{`` to the next ``}``; array
brackets and separating commas between records are ignored.

Framing is distributed: whether a line continues a record opened on an
earlier line depends only on the last brace before it, which is found by a
two-level scan (within blocks of lines, then across block summaries), so no
file is ever gathered into one task. Records that start and end on one line
need no grouping at all; only fragments of multi-line records are shuffled,
by record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Lines per block of the framing scan.
BLOCK_LINES = 1 << 14

def _first_close(seg):
    pos = F.instr(seg, "}")
    return F.when(pos > 0, F.substring(seg, F.lit(1), pos)).otherwise(seg)


def frame_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Records framed from raw lines: ``file_name, line_no, idx, text``.

    ``line_no`` is the line holding the record's ``{`` and ``idx`` its
    position among the ``{`` of that line (1-based); ``text`` runs from ``{``
    to ``}`` inclusive with newlines kept. A record left open at the end of a
    file ends there.
    """
    df = lines.select("file_name", "line_no", "line").where(F.col("line").isNotNull())
    df = df.withColumns({
        "_segs": F.split("line", r"\{", -1),
        "_last": F.regexp_extract("line", r"([{}])[^{}]*$", 1),
        "_block": F.floor(F.col("line_no") / F.lit(block_lines)).cast("long"),
    }).withColumn("_n_open", F.size("_segs") - 1)
    summary = F.when(F.col("_last") != "", F.struct(
        F.col("line_no").alias("line_no"), F.col("_n_open").alias("idx"),
        (F.col("_last") == "{").alias("open")))
    df = df.withColumn("_summary", summary)
    in_block = Window.partitionBy("file_name", "_block").orderBy("line_no") \
        .rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_before", F.last("_summary", ignorenulls=True).over(in_block))
    # Every block gets a row, also one without braces, so its lines get a carry.
    blocks = (df.groupBy("file_name", "_block")
              .agg(F.max_by("_summary", F.when(F.col("_summary").isNotNull(),
                                               F.col("line_no"))).alias("_block_last")))
    across = Window.partitionBy("file_name").orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("file_name", "_block",
                          F.last("_block_last", ignorenulls=True).over(across).alias("_carry"))
    df = df.join(carry, ["file_name", "_block"], "left")
    state = F.coalesce("_before", "_carry")
    df = df.withColumn("_state", state)

    pieces = df.select("file_name", "line_no", "_state",
                       F.posexplode("_segs").alias("_idx", "_seg"))
    cont = (pieces.where((F.col("_idx") == 0) & F.coalesce(F.col("_state.open"), F.lit(False)))
            .select("file_name",
                    F.col("_state.line_no").alias("key_line"),
                    F.col("_state.idx").alias("key_idx"),
                    F.col("line_no").alias("frag_line"),
                    _first_close(F.col("_seg")).alias("frag")))
    starts = (pieces.where(F.col("_idx") >= 1)
              .select("file_name", F.col("line_no").alias("key_line"),
                      F.col("_idx").alias("key_idx"), F.col("line_no").alias("frag_line"),
                      F.concat(F.lit("{"), _first_close(F.col("_seg"))).alias("frag")))
    # A record opened and closed on its own line is complete: no grouping.
    whole = starts.where(F.col("frag").endswith("}"))
    open_starts = starts.where(~F.col("frag").endswith("}"))
    multi = (open_starts.unionByName(cont)
             .groupBy("file_name", "key_line", "key_idx")
             .agg(F.array_sort(F.collect_list(F.struct("frag_line", "frag"))).alias("_parts"))
             .select("file_name", "key_line", "key_idx",
                     F.array_join(F.transform("_parts", lambda p: p["frag"]), "\n")
                     .alias("frag")))
    return (whole.select("file_name", "key_line", "key_idx", "frag")
            .unionByName(multi)
            .select("file_name", F.col("key_line").alias("line_no"),
                    F.col("key_idx").alias("idx"), F.col("frag").alias("text")))


def parse_records(records: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(parsed, rejects)`` from framed records.

    parsed: ``file_name, line_no`` and the schema's fields (a missing key is
    null); rejects: ``file_name, line_no, text`` for records that are not a
    valid JSON object. No bad record fails the job.
    """
    parsed = _with_parse(records, schema)
    good = parsed.where("_ok").select(
        "file_name", "line_no", *[F.col(f"_j.{f.name}").alias(f.name) for f in schema.fields])
    bad = parsed.where("NOT _ok").select("file_name", "line_no", "text")
    return good, bad


def _with_parse(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``_ok`` and the typed fields ``_j``; a value of another type is null."""
    members = F.from_json("text", "map<string,string>", {"allowSingleQuotes": "false"})
    parsed = records.withColumn("_m", members)
    fields = [F.element_at("_m", f.name).try_cast(f.dataType).alias(f.name)
              for f in schema.fields]
    return parsed.withColumns({"_ok": F.col("_m").isNotNull(), "_j": F.struct(*fields)})


def record_lines(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Each parsable record as one ``key:value,key:value`` line in source key order.

    String values are decoded and written unquoted, numbers exactly as in the
    source, JSON null as the empty string; missing keys are omitted.
    """
    df = _with_parse(records, schema).where("_ok")
    # without escapes and strings, only numbers, true, false and null stand after the colons
    bare = F.regexp_replace(F.regexp_replace("text", r"(?s)\\.", ""), r'"[^"]*"', '""')
    df = df.withColumn("_kv", F.arrays_zip(
        F.json_object_keys("text").alias("k"),
        F.regexp_extract_all(bare, F.lit(r":\s*([^,}\s]+)"), 1).alias("v")))

    def render(kv):
        value = F.when(kv["v"] == '""', F.element_at("_m", kv["k"])).when(
            kv["v"] != "null", kv["v"])
        return F.concat(kv["k"], F.lit(":"), F.coalesce(value, F.lit("")))

    return df.select("file_name", "line_no",
                     F.array_join(F.transform("_kv", render), ",").alias("value"))


def read_json_records(spark, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(parsed, rejects)`` from raw files of flat JSON objects.

    The files are read as text split on ``}``: every piece ends where a
    record ends, and the record is the text after the piece's last ``{``,
    with both braces restored. The text source divides large files into
    splits and never loses or doubles a piece at a split border, so a file is
    read in parallel. Pieces without ``{`` (array brackets, separators,
    trailing text) are not records. ``parsed`` holds ``file_name`` and the
    schema's fields; ``rejects`` holds ``file_name`` and the record ``text``.
    """
    raw = (spark.read.option("lineSep", "}").text(path)
           .select(F.col("_metadata.file_path").alias("file_name"), "value"))
    records = (raw.where(F.col("value").contains("{"))
               .select("file_name",
                       F.concat(F.lit("{"), F.substring_index("value", "{", -1), F.lit("}"))
                       .alias("text")))
    parsed = _with_parse(records, schema)
    good = parsed.where("_ok").select(
        "file_name", *[F.col(f"_j.{f.name}").alias(f.name) for f in schema.fields])
    bad = parsed.where("NOT _ok").select("file_name", "text")
    return good, bad
