"""Queries that run the corpus operators on a data directory, reporting large outputs as digests."""

from collections.abc import Callable, Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, chat_trees, pii, quality, secret_scan, token_files, top_k
from tillroll.llm.chat_digests import digest_conversations
from tillroll.llm.decontamination import flag_contaminated
from tillroll.llm.near_duplicates import find_near_duplicate_groups
from tillroll.llm.pii_candidates import BASE_KINDS
from tillroll.llm.tables import read_corpus_table
from tillroll.llm.tokenizing import read_tokenizer
from tillroll.llm.url_filter import SiteRule, classify_urls
from tillroll.sources.scratch import new_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SITE_RULES = (
    SiteRule("allow", "com"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL for the query `name`. The SQL assumes unique ids."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format turns as prefix trees, read them back, and hash each conversation and its loss."""
    tokenizer = read_tokenizer(BYTE_TOKENIZER)
    sequences = chat_trees.format_chat_trees(turns, tokenizer)
    return digest_conversations(chat_trees.read_chat_trees(sequences, tokenizer))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL filter verdict, with the matching site rule or vocabulary terms."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), SITE_RULES
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.array_join("hits.term", ",").alias("terms"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its base spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned_docs = pii.find_pii(docs, pii.bootstrap_pii_model(docs), "found")
    return _span_report(scanned_docs, BASE_KINDS, lambda span: span["base"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def bpe_digests() -> list[Column]:
    """Return token count, token id digest and decoded text digest columns for `bpe.round_trip`."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and hash its token ids and decoded text."""
    tokenizer = read_tokenizer(WORD_TOKENIZER)
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, tokenizer).select("doc_id", *bpe_digests())


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of its base rule matches."""
    scanned_docs = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), name="found"
    )
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return _span_report(scanned_docs, kinds, lambda span: span["kind"].isin(kinds))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% of documents held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir))
    return quality.score_quality(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top 5 matches among all embeddings by inner product."""
    vectors = top_k.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k.top_k_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Arrow token files, and read back their offsets and checksums."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_folder(spark, "tokens")
    token_files.write_token_files(
        docs, output_dir, read_tokenizer(BYTE_TOKENIZER), end_id=0
    )
    return token_files.read_token_files(spark, output_dir, as_bytes=True).select(
        "doc_id",
        "start",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _span_report(
    docs: DataFrame, kinds: Sequence[str], is_base: Callable[[Column], Column]
) -> DataFrame:
    """Summarise `found` as base span counts by kind, a base span digest, and all spans as text."""

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("found", is_base)
    return docs.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )
