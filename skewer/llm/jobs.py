"""Jobs: each takes ``(spark, data_dir)`` and returns one row for each input row.

The operators have more general interfaces; a job reads its whole table, applies
the operator with production settings and returns ids, counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewer.llm import (byte_pairs, byte_repeats, jaccard_join, mixing, near_duplicates,
                        page_text, quality, shards, top_k, toxicity, vector_codes, vectors, whitening, word_repeats)
from skewer.llm.ship import ship_package
from skewer.llm.storage import stored
from skewer.operators.joins import checked_broadcast
from skewer.sources.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE token count and digests of ids and decoded text, per document."""
    return byte_pairs.token_digests(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality.judge(read_table(spark, data_dir, "documents"),
                         read_table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that a mix with set source weights takes."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.allocate(stored(sizes, "sizes")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    return page_text.extract(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_shared")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector id."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantised(F.col("embedding")).alias("values"))
    return top_k.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from the examples."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.score_documents(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of documents at least 85% alike that each document belongs to; the first is kept."""
    return near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that stand earlier in the corpus."""
    return byte_repeats.repeat_digests(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of documents before it."""
    return word_repeats.passage_digests(read_table(spark, data_dir, "documents"))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of near equal bytes for all documents, equal texts together."""
    return shards.assign(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of documents at least 80% alike that each document belongs to, by a similarity join."""
    return jaccard_join.group_similar(read_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every vector, a row for each component."""
    whole, width = vectors.whole_vectors(read_table(spark, data_dir, "embeddings"), 256)
    model = whitening.fit(whole, width)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    if model is None:
        return spark.createDataFrame([], schema)
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return (whitening.whiten(whole, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", explained[F.col("place")].alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte code of every vector with its error, alone and summed over its label."""
    whole, width = vectors.whole_vectors(read_table(spark, data_dir, "embeddings"), 256, "label")
    schema = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
    if not width:
        return spark.createDataFrame([], schema)
    codebooks = vector_codes.fit_codebooks(whole, width)
    coded = stored(vector_codes.encode(whole, codebooks), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.join(checked_broadcast(by_label), F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256")))
