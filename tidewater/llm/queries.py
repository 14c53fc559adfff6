"""Each operator applied with its production settings to a whole stored table.

Every function takes the session and the folder that holds one Parquet dataset
per table, and returns one row per row of its table unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import decoded, encoded, ids_digest, read_tokenizer
from tidewater.llm.fertility import judge_fertility
from tidewater.llm.languages import fit_languages, identify_languages
from tidewater.llm.mixing import mix_sources, taken_words
from tidewater.llm.neighbours import nearest_neighbours
from tidewater.llm.pages import extract_main_text
from tidewater.llm.passages import remove_repeated_passages
from tidewater.llm.repeated_lines import remove_repeated_lines
from tidewater.llm.sampling import fixed_sample
from tidewater.llm.simhash import near_duplicates
from tidewater.llm.toxicity import fit_toxicity, score_toxicity
from tidewater.sources.tables import read_table

FOLDS = 5              # one part in so many of the documents is held out from every fit
MAX_LABELLED = 20_000  # labelled documents that a classifier is fitted on at most


def read_vocabulary(name: str) -> bytes:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def source_weights(names: list[str | None]) -> list[int]:
    """Weights 1, 2 and 3 in turn."""
    return [i % 3 + 1 for i in range(len(names))]


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def labelled_documents(docs: DataFrame, tables_dir: str) -> DataFrame:
    """Text and labels of at most ``MAX_LABELLED`` of ``docs``, outside the held-out part."""
    labels = read_table(docs.sparkSession, tables_dir, "labels").where(F.col("doc_id").isNotNull() & ~held_out())
    chosen = fixed_sample(labels, "doc_id", MAX_LABELLED, labels.count())
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of those not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(labelled_documents(docs, tables_dir))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "patterns")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: 3-word shingles, 3 bits at most."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of every document, as a digest, once passages of 20 words that start earlier are removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, window=20, joined=True).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return taken_words(mix_sources(read_table(spark, tables_dir, "documents"), source_weights))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    config = read_tokenizer()
    docs = decoded(encoded(read_table(spark, tables_dir, "documents").select("doc_id", "text"), config), config)
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), ids_digest().alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_fertility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, tokenizer fertility and verdict of every document."""
    return judge_fertility(read_table(spark, tables_dir, "documents"), read_vocabulary("piece_bpe_32k.model"),
                           read_vocabulary("byte_bpe_multi_50k.tiktoken"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the languages of those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    filters = fit_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), filters).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of each one whose id is divisible by 100."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines left of every document, as a digest, once lines of 40 characters found in 5 documents are removed."""
    docs = remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"), min_length=40, min_docs=5)
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
