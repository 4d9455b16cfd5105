"""Queries that run each operator with production parameters on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.llm.language import tag_languages, train_language_model
from eventstate.llm.licenses import detect_document_licenses, train_license_model
from eventstate.llm.line_dedup import dedup_lines
from eventstate.llm.neighbours import VectorIndex
from eventstate.llm.packing import pack_sequences
from eventstate.llm.sentence_pieces import encode_pieces
from eventstate.llm.simhash import simhash_components
from eventstate.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from eventstate.llm.url_filter import ALLOW, BLOCK
from eventstate.sources.files import escape_glob
from eventstate.sources.tables import create_dataframe

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Curated allow/block rules by host and path prefix.
URL_LIST = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(escape_glob(f"{data_dir.rstrip('/')}/{table}.parquet"))


def create_url_list_df(spark: SparkSession) -> DataFrame:
    """Return ``URL_LIST`` as a DataFrame for :func:`eventstate.llm.url_filter.classify_urls`."""
    return create_dataframe(spark, URL_LIST, "host string, path string, verdict string")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report their positions."""
    return dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint as 16 hex digits and the smallest id in its cluster."""
    components = simhash_components(read(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(
        read(spark, data_dir, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )
    n_pieces = F.array_size("piece_ids").alias("n_pieces")
    return encoded.select("doc_id", n_pieces, "piece_ids", "round_trips")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document, with supporting evidence."""
    docs = read(spark, data_dir, "documents")
    return detect_document_licenses(docs, train_license_model(docs))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    return build_packing_plan(read(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack document pieces, replacing their token ids with a checksum to keep rows small."""
    return pack_sequences(_tokenize_with_checksums(docs).drop("ids"), SEQUENCE_TOKENS)


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Pack document pieces, keeping the token ``ids`` needed to assemble training rows."""
    return pack_sequences(_tokenize_with_checksums(docs), SEQUENCE_TOKENS)


def _tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    pieces = tokenize_and_chunk(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return tag_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )
