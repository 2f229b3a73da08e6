"""From raw documents to token ids: five stages, each stored before the next begins.

``run(spark, data_dir)`` applies :data:`STAGES` to the table ``documents``. A
stage is a function of the session, the documents its predecessor kept and the
folder of the input tables. All stages but the last return documents with the
columns they had; the last returns their token ids.

A document without a ``doc_id`` gets one made from its text, above all usual ids,
so it comes after the documents that have one. Rows with the same ``doc_id`` and
text are one document. Columns that a stage does not use travel with their row as
one value, so they may have any names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewer.llm import byte_pairs, mixing, near_duplicates, quality, word_repeats
from skewer.llm.jobs import read_table
from skewer.llm.storage import stored


def with_ids(docs: DataFrame) -> DataFrame:
    """Give documents without a ``doc_id`` one of 2**62 and more, the same for the same text."""
    made = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used`` and all others in one, ``others``."""
    others = [F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(docs.columns) if name not in used]
    return docs.select(*used, F.struct(*(others or [F.lit(0).alias("none")])).alias("others"))


def unpacked(table: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The columns of documents that :func:`packed` put together, as they were."""
    return table.select(*(F.col(name) if name in used else F.col("others").getField(f"c{i}").alias(name)
                          for i, name in enumerate(columns)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the quality model reject."""
    used = ("doc_id", "text")
    verdicts = quality.judge(packed(docs, *used), read_table(spark, data_dir, "labels"), carried=[*used, "others"])
    return unpacked(verdicts.where("kept"), docs.columns, *used)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates, and one row of it."""
    docs = with_ids(docs)
    kept = stored(near_duplicates.group_near_duplicates(docs).where("kept")
                  .groupBy("doc_id").agg(F.count("*").alias("n_rows")), "kept")
    once = docs.join(kept.where("n_rows = 1"), "doc_id", "left_semi")
    # only the few repeated rows are compared by their text
    repeated = docs.join(kept.where("n_rows > 1"), "doc_id", "left_semi")
    return once.union(repeated.dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; drop what is left empty."""
    used = ("doc_id", "text", "n_chars")
    left = word_repeats.remove_passages(packed(with_ids(docs), *used), carried=["doc_id", "n_chars", "others"])
    text = F.col("kept")
    cut = (left.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
           .withColumn("text", text)
           .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length(text).cast("long"))
                       .otherwise(F.col("n_chars"))))
    return unpacked(cut, docs.columns, *used)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not, once or twice."""
    used, columns = ("doc_id", "source", "text"), docs.columns
    docs, size = packed(with_ids(docs), *used), mixing.word_count(F.col("text"))
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    # equal rows are taken equally often, so one of them tells for all
    copies = (mixing.allocate(sizes).where("copies > 0")
              .select(F.col("doc_id").alias("id"), F.col("source").alias("from"),
                      F.col("size").alias("n_words"), "copies").distinct())
    same = ((F.col("doc_id") == F.col("id")) & (F.col("mix_size") == F.col("n_words"))
            & F.col("source").eqNullSafe(F.col("from")))
    taken = (docs.withColumn("mix_size", size).join(copies, same)
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
    return unpacked(taken, columns, *used)


def encode_and_verify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, packed; an error if they do not decode to its text."""
    encoded = byte_pairs.encode_documents(docs.select("doc_id", "source", "text"), carried=["doc_id", "source", "text"])
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    checked = F.when(same, F.col("ids")).otherwise(
        F.raise_error(F.concat(F.lit("ids do not give back the text of document "), "doc_id")))
    return encoded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          checked.alias("ids"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_and_verify),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
